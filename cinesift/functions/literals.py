"""Lists of mappings written as Python literals, the form in which the catalog export keeps its list fields."""

from __future__ import annotations

import ast
import json
import warnings
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A list of mappings whose strings hold neither escapes nor control characters and whose other values are whole
# numbers: but for its single quotes, that is JSON.
STRING = r"""(?:'[^'\\\p{Cntrl}]*+'|"[^"\\\p{Cntrl}]*+")"""
PAIR = rf" *+{STRING} *+: *+(?:{STRING}|-?(?:0|[1-9][0-9]*+)) *+"
MAPPING = rf" *+\{{(?: *+|{PAIR}(?:,{PAIR})*+)\}} *+"
PLAIN = rf"^\[(?: *+|{MAPPING}(?:,{MAPPING})*+)\]$"


def _as_json(text: str, keys: Sequence[str]) -> str | None:
    """The list as JSON, reduced to ``keys``; None if the text is no such list."""
    try:
        found = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(found, list) or not all(isinstance(entry, dict) for entry in found):
        return None
    found = [{key: entry[key] for key in keys if entry.get(key) is not None} for entry in found]
    if any(type(value) not in (str, int) for entry in found for value in entry.values()):
        return None
    return json.dumps(found)


def read_mappings(text: Column, keys: Sequence[str]) -> Column:
    """The list's mappings as structs of ``keys``, all text; NULL if the text is no list of mappings.

    A key that is missing or holds ``None`` is NULL.  A list where one of
    ``keys`` holds anything but text or a whole number is not read.  Plain lists,
    nearly all, go to Spark's JSON reader; only those with escapes, constants,
    nested values or trailing commas go through Python first.
    """

    @F.pandas_udf(StringType())
    def translated(texts: pd.Series) -> pd.Series:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")  # unknown escapes, which Python keeps as they are
            return texts.map(lambda t: _as_json(t, keys), na_action="ignore")

    plain = text.rlike(PLAIN)
    as_json = F.when(plain, text).otherwise(translated(F.when(~plain, text)))
    schema = f"array<struct<{', '.join(f'{key} string' for key in keys)}>>"
    return F.from_json(as_json, schema, {"allowSingleQuotes": "true"})
