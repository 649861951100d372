"""Number parsing for raw transaction and bar text.

A "decimal number" here is an optional sign, digits with an optional fraction
(or a bare fraction such as ``.5``) and an optional exponent. Spark's own cast
is more liberal (it accepts ``12d`` and ``NaN``), so the text is matched first
and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions._util import ColumnOrName, as_col
from ledgerwatch.functions.text import strip_ws

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"

_INF = float("inf")


def finite_decimal(c: ColumnOrName) -> Column:
    """The text as a double if it is a decimal number with a finite value, else NULL.

    The text is read once: the whole-text match is empty when the text is not
    a decimal, and the empty string casts to NULL.
    """
    value = F.regexp_extract(as_col(c), DECIMAL_PATTERN, 0).try_cast("double")
    return F.when(F.abs(value) < F.lit(_INF), value)


def clean_amount(c: ColumnOrName) -> Column:
    """Lenient amount: drop every comma and surrounding white space, then parse.

    ``'1,234.50'`` gives 1234.5 and ``'1.234,56'`` gives 1.23456 (decimal commas
    are read as thousands separators, like the lenient detector). ``''``,
    ``'NaN'``, ``'Infinity'``, ``'$5.00'`` and ``'47.33 USD'`` give NULL.
    """
    return finite_decimal(strip_ws(F.replace(as_col(c), F.lit(","), F.lit(""))))


def strict_amount(c: ColumnOrName) -> Column:
    """Strict amount: surrounding white space is allowed, commas are not."""
    return finite_decimal(strip_ws(c))


def whole_int32(c: ColumnOrName) -> Column:
    """The text as an int if it is a whole number that fits in 32 bits, else NULL."""
    text = as_col(c)
    return F.when(text.rlike(WHOLE_PATTERN), text.try_cast("int"))
