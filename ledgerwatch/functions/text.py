"""Text helpers: white space, line endings and delimited-field splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions._util import ColumnOrName, as_col

# White space as Java's \s sees it: space, tab, newline, vertical tab, form
# feed, carriage return.
WS_CHARS = " \t\n\x0b\f\r"

# Every character with Unicode's White_Space property, no-break spaces included.
UNICODE_WS_CHARS = (
    "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# One comma-separated field with the comma before it (the line gets a leading
# comma, so every match is non-empty and no field is skipped). A field that
# starts with a double quote runs to its closing quote and may contain commas
# and doubled quotes; any other field runs to the next comma. Possessive
# quantifiers keep long quoted fields from growing the regex stack.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'

# The same, but a quoted field without a closing quote runs to the end of the line.
OPEN_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"|\z)|[^,]*+)'


def strip_ws(c: ColumnOrName) -> Column:
    """Remove surrounding white space (not only spaces, unlike ``F.trim``)."""
    return F.btrim(as_col(c), F.lit(WS_CHARS))


def strip_unicode_ws(c: ColumnOrName) -> Column:
    """Remove surrounding white space of any script."""
    return F.btrim(as_col(c), F.lit(UNICODE_WS_CHARS))


def drop_trailing_cr(c: ColumnOrName) -> Column:
    """Remove exactly one carriage return at the very end of a line."""
    text = as_col(c)
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def is_blank(c: ColumnOrName) -> Column:
    """True for an empty line or one made only of white space."""
    return strip_ws(c) == F.lit("")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.nullif(value, F.lit(""))


def _unquote_open(field: Column) -> Column:
    is_open = field.startswith('"') & (~field.endswith('"') | (F.length(field) == 1))
    return _unquote(F.when(is_open, F.concat(field, F.lit('"'))).otherwise(field))


def csv_fields(line: ColumnOrName, open_quotes: bool = False) -> Column:
    """Split one CSV line into an array of field texts.

    Quoted fields lose their quotes and doubled quotes become one; spaces are
    kept; empty fields become NULL elements. A line of six commas gives seven
    NULLs. With ``open_quotes`` a quoted field that is still open at the end
    of the line stops there and loses its opening quote.
    """
    pattern = OPEN_CSV_FIELD_PATTERN if open_quotes else CSV_FIELD_PATTERN
    raw = F.regexp_extract_all(F.concat(F.lit(","), as_col(line)), F.lit(pattern), 1)
    return F.transform(raw, _unquote_open if open_quotes else _unquote)


def tsv_fields(line: ColumnOrName) -> Column:
    """Split one tab-separated line; empty fields become NULL elements."""
    return F.transform(F.split(as_col(line), "\t", -1), lambda f: F.nullif(f, F.lit("")))


def field_at(fields: ColumnOrName, index: int) -> Column:
    """Element ``index`` (0-based) of a field array, NULL when the line is short."""
    return F.get(as_col(fields), index)
