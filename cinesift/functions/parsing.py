"""Free-text parsers for money, dates and durations, as native Spark expressions.

Every parser maps NULL to NULL and never raises: text that cannot be read gives
NULL (or 0 for durations, see :func:`parse_duration`), so one bad row cannot fail
a job.  The patterns are Java regular expressions run by the JVM, so the whole
projection stays inside whole-stage code generation.

Matching rules shared by all patterns:

* "white space" is the set of characters a Python ``str`` pattern calls ``\\s``;
  it includes the no-break space U+00A0 (written out in :data:`WS`).
* digits are the ASCII digits 0-9 only.
* ``.`` matches anything but a newline (the ``(?d)`` flag).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space class of Python str patterns: ASCII tab..carriage return, the
# four information separators, space, NEL, no-break space, Ogham space mark, the
# en quad..hair space block, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# ---------------------------------------------------------------------------
# Money
# ---------------------------------------------------------------------------

# A dollar range: from the first "$" to the last hyphen, en dash or em dash that
# is not followed by a lower-case letter.  It is replaced by a lone "$", keeping
# the upper end of "$1.2-1.5 million".
RANGE_SPAN = r"(?d)\$.*[-–—](?![a-z])"

# Citation marks such as "[12]" and the white space after them.
CITATION = r"\[[0-9]+\]" + WS + "*"

# Form A: "$", a number with an optional decimal part, then million / millon /
# billion / billon.
MONEY_SCALED = r"\$" + WS + r"*[0-9]+\.?[0-9]*" + WS + r"*[mb]illi?on"
# Form B: "$" and digits grouped by "," or "." in threes, not followed by one
# white space and million or billion.
MONEY_GROUPED = r"\$" + WS + r"*[0-9]{1,3}(?:[,.][0-9]{3})+(?!" + WS + r"[mb]illion)"

_CI = "(?iu)"
MONEY_TOKEN = _CI + "(?:" + MONEY_SCALED + ")|(?:" + MONEY_GROUPED + ")"

# Of a money token: its digits with their separators, and the first letter of its unit.
MONEY_NUMBER = "[0-9][0-9,.]*"
MONEY_UNIT = _CI + "([mb])ill"


def collapse_range(text: Column) -> Column:
    """Keeps the upper end of a dollar range (``$10-$12 million`` -> ``$$12 million``)."""
    return F.regexp_replace(text, F.lit(RANGE_SPAN), F.lit("\\$"))


def strip_citations(text: Column) -> Column:
    """Removes ``[n]`` citation marks and the white space after them."""
    return F.regexp_replace(text, F.lit(CITATION), F.lit(""))


def matches_money(text: Column) -> Column:
    """True when either money form occurs anywhere in the text (case-insensitive)."""
    return text.rlike(MONEY_TOKEN)


def extract_money(text: Column) -> Column:
    """The leftmost money token; form A wins at equal positions.  NULL on no match."""
    return F.regexp_substr(text, F.lit(MONEY_TOKEN))


def parse_money(token: Column) -> Column:
    """A money token to dollars: millions and billions are scaled, grouped digits read.

    ``$21.5 million`` -> 21500000, ``$1,234,567`` -> 1234567, ``$1.234`` -> 1.234.
    A token that does not read as a number (``$1.234.567``) gives NULL.
    """
    number = F.replace(F.regexp_substr(token, F.lit(MONEY_NUMBER)), F.lit(",")).try_cast("double")
    unit = F.lower(F.regexp_extract(token, MONEY_UNIT, 1))
    return number * F.when(unit == "m", 1e6).when(unit == "b", 1e9).otherwise(1.0)


def money_text(text: Column, citations: bool = False) -> Column:
    """Prepares money text for extraction: range collapse, then optional citation removal."""
    out = collapse_range(text)
    return strip_citations(out) if citations else out


def parse_money_text(text: Column, citations: bool = False) -> Column:
    """Free money text to dollars: prepare, extract the leftmost token, parse it."""
    return parse_money(extract_money(money_text(text, citations)))


# ---------------------------------------------------------------------------
# Dates
# ---------------------------------------------------------------------------

# The twelve English month names, capitalized, in calendar order.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
_MONTH = "(?:" + "|".join(MONTH_NAMES) + ")"

# (1) "July 11, 1990" (day 10-39); (2) "1990-07-11" with any separators;
# (3) "July 1990"; (4) "1990".  Case-sensitive; the earlier form wins at a position.
DATE_FULL = _MONTH + WS + r"[123][0-9]," + WS + "[0-9]{4}"
DATE_NUMERIC = r"[0-9]{4}.[01][0-9].[123][0-9]"
DATE_MONTH_YEAR = _MONTH + WS + "[0-9]{4}"
DATE_YEAR = "[0-9]{4}"
DATE_TOKEN = "(?d)" + "|".join([DATE_FULL, DATE_NUMERIC, DATE_MONTH_YEAR, DATE_YEAR])

_DATE_PARTS = (
    "(?d)^(?:"
    + "(" + _MONTH + ")" + WS + "([123][0-9])," + WS + "([0-9]{4})"
    + "|([0-9]{4}).([01][0-9]).([123][0-9])"
    + "|(" + _MONTH + ")" + WS + "([0-9]{4})"
    + "|([0-9]{4})"
    + ")$"
)


def _month_number(name: Column) -> Column:
    pairs = []
    for i, m in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(m), F.lit(f"{i:02d}")]
    return F.element_at(F.create_map(*pairs), name)


def matches_date(text: Column) -> Column:
    """True when any of the four date forms occurs in the text."""
    return text.rlike(DATE_TOKEN)


def extract_date(text: Column) -> Column:
    """The leftmost date token of the four forms; NULL on no match."""
    return F.regexp_substr(text, F.lit(DATE_TOKEN))


def parse_date_token(token: Column) -> Column:
    """A date token to a date; a missing month or day is 1; impossible dates give NULL."""
    def g(i: int) -> Column:
        part = F.regexp_extract(token, _DATE_PARTS, i)
        return F.when(part != "", part)

    year = F.coalesce(g(3), g(4), g(8), g(9))
    month = F.coalesce(_month_number(g(1)), g(5), _month_number(g(7)), F.lit("01"))
    day = F.coalesce(g(2), g(6), F.lit("01"))
    iso = F.concat_ws("-", year, month, day)
    return F.when(year != "0000", F.try_to_date(iso, "yyyy-MM-dd"))


def parse_mixed_date(text: Column) -> Column:
    """Free date text to a date via the leftmost of the four forms."""
    return parse_date_token(extract_date(text))


# ---------------------------------------------------------------------------
# Durations
# ---------------------------------------------------------------------------

# (A) hours "h", optional "o", "u", "r", "s", then optional minutes; or (B) bare
# minutes before "m".  Case-sensitive.
DURATION = "([0-9]+)" + WS + "*ho?u?r?s?" + WS + "*([0-9]*)|([0-9]+)" + WS + "*m"
# Whole text is a number and "minutes" (one trailing newline allowed).
DURATION_STRICT = "(?iu)^[0-9]*" + WS + r"*minutes\n?\z"
# Text starts with a number and "m".
DURATION_LOOSE = "(?iu)^[0-9]*" + WS + "*m"


def parse_duration(text: Column) -> Column:
    """Running-time text to minutes.

    Bare minutes when they are not 0, else hours * 60 + minutes; unreadable text
    gives 0.  NULL text stays NULL.
    """
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(text, DURATION, i).try_cast("double"), F.lit(0.0))

    hours, minutes, bare = part(1), part(2), part(3)
    return F.when(text.isNotNull(), F.when(bare != 0, bare).otherwise(hours * 60 + minutes))


def is_strict_minutes(text: Column) -> Column:
    return text.rlike(DURATION_STRICT)


def is_loose_minutes(text: Column) -> Column:
    return text.rlike(DURATION_LOOSE)


# ---------------------------------------------------------------------------
# Identifiers, flags and typed casts
# ---------------------------------------------------------------------------

IMDB_ID = "tt[0-9]{7}"

# A decimal number with an optional exponent, surrounded by optional blanks.
DECIMAL_TEXT = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def extract_id(text: Column, pattern: str = IMDB_ID) -> Column:
    """The leftmost match of ``pattern`` (an imdb id by default); NULL on no match."""
    return F.regexp_substr(text, F.lit(pattern))


def to_flag(text: Column, true_text: str = "True") -> Column:
    """True only for exactly ``true_text``; anything else, NULL included, is false."""
    return F.coalesce(text == F.lit(true_text), F.lit(False))


def as_long(text: Column) -> Column:
    """Integer text to bigint; NULL when the text is not an integer."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def as_double(text: Column) -> Column:
    """Decimal text (exponent form allowed) to double; NULL otherwise, never NaN."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def as_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text in ``fmt`` to a date; NULL when not a valid date."""
    return F.try_to_date(text, fmt)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a zone-less timestamp in UTC, independent of the session zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
