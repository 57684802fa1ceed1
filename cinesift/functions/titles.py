"""Titles made comparable across sources."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ASCII_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "


def _plain(title: str) -> str:
    letters = (c for c in unicodedata.normalize("NFD", title) if unicodedata.category(c)[0] != "M")
    return "".join(letters).lower().strip()


@F.pandas_udf(StringType())
def _plain_titles(titles: pd.Series) -> pd.Series:
    return titles.map(_plain, na_action="ignore")


def title_key(title: Column) -> Column:
    """The title without accents, capitals and outer white space; NULL if nothing is left.

    Spark has no Unicode decomposition, so titles beyond ASCII, which are few, go through Python.
    """
    is_ascii = F.octet_length(title) == F.char_length(title)
    plain = F.when(is_ascii, F.lower(F.btrim(title, F.lit(ASCII_SPACE)))).otherwise(_plain_titles(F.when(~is_ascii, title)))
    return F.nullif(plain, F.lit(""))
