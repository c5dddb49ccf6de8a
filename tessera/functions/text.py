"""Tokenisers and string helpers, all built from JVM-side Spark expressions.

Three ways of cutting text into words are in use:

* ``whitespace``: runs of space, tab, newline, carriage return and form feed;
  empty tokens are dropped; case and punctuation stay.
* ``nonword``: runs of characters other than ASCII letters, ASCII digits and
  underscore (so accented letters separate words); empty tokens are dropped.
* ``space``: every single space separates, and empty tokens are kept, so a
  line that starts with two spaces yields two empty tokens first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator patterns (Java regular expressions) of the three tokenisers.
WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"
NONWORD_RUN = "[^A-Za-z0-9_]+"
SINGLE_SPACE = " "
# Search fields split on anything that is not a Unicode letter or digit.
NOT_LETTER_OR_DIGIT = "[^\\p{L}\\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(col: Column | str, mode: str = "whitespace") -> Column:
    """An ``array<string>`` of tokens of ``col`` under one of the three modes."""
    c = _col(col)
    if mode == "whitespace":
        return F.filter(F.split(c, WHITESPACE_RUN), lambda t: t != F.lit(""))
    if mode == "nonword":
        return F.filter(F.split(c, NONWORD_RUN), lambda t: t != F.lit(""))
    if mode == "space":
        # split() takes a regex; a lone space is literal.  Limit -1 keeps trailing empties.
        return F.split(c, SINGLE_SPACE, -1)
    raise ValueError(f"unknown tokenizer mode {mode!r}")


def search_tokens(col: Column | str) -> Column:
    """Tokens of a searchable text field: lower-cased, split on non-letters/digits."""
    return F.filter(F.split(F.lower(_col(col)), NOT_LETTER_OR_DIGIT), lambda t: t != F.lit(""))


def capitalize_first(col: Column | str) -> Column:
    """First character upper-cased, the rest unchanged; NULL stays NULL.

    Unlike ``initcap`` this leaves every later character as it is.
    """
    c = _col(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def string_length(col: Column | str) -> Column:
    """Length in characters (code points); NULL stays NULL."""
    return F.length(_col(col))


def concat_with(cols: list[Column | str], sep: str) -> Column:
    """Joins values with ``sep``; NULL if any part is NULL (unlike ``concat_ws``)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def plain_decimal(col: Column | str) -> Column:
    """A double of less than 10^8 as its shortest decimal, never in scientific notation: ``0.00012``, not ``1.2E-4``."""
    text = _col(col).cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,30)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def year_month_key(year: Column, month: Column) -> Column:
    """``2014-3``: the year, a hyphen and the month without zero padding."""
    return F.concat(year.cast("int").cast("string"), F.lit("-"), month.cast("int").cast("string"))


def canonical_pair(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """Orders two ids so that an undirected pair has one key: (least, greatest)."""
    return F.least(_col(a), _col(b)), F.greatest(_col(a), _col(b))


def parse_long(col: Column | str) -> Column:
    """A trimmed text read as a 64-bit integer; NULL when it is not one."""
    return F.trim(_col(col)).try_cast("bigint")


def parse_int(col: Column | str) -> Column:
    """A trimmed text read as a 32-bit integer; NULL when it is not one."""
    return F.trim(_col(col)).try_cast("int")


def wildcard_to_like(pattern: str, escape: str = "\\") -> str:
    """Turns a ``*``/``?`` wildcard into a LIKE pattern with ``escape`` as escape.

    ``*`` is any run of characters, ``?`` exactly one, every other character
    stands for itself (``%``, ``_`` and the escape are escaped).
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in ("%", "_", escape):
            out.append(escape + ch)
        else:
            out.append(ch)
    return "".join(out)
