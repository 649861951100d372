"""Strict wall-clock time parsing.

Times are matched against their exact layout and then assembled with
``try_make_timestamp_ntz``, which returns NULL for dates that do not exist
(day 32, 29 February in a common year). The result is a ``TIMESTAMP_NTZ``, so
it does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions._util import ColumnOrName, as_col

_HOUR = r"(?:[01][0-9]|2[0-3])"
_MINUTE = r"[0-5][0-9]"
_WS = r"[ \t\n\x0B\f\r]*"

DAY_FIRST_PATTERN = rf"[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} {_HOUR}:{_MINUTE}"
BAR_DOTTED_PATTERN = rf"[0-9]{{4}}\.[0-9]{{2}}\.[0-9]{{2}} {_HOUR}:{_MINUTE}"
BAR_ISO_PATTERN = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_HOUR}:{_MINUTE}:{_MINUTE}"


def _int_at(text: Column, pos: int, length: int) -> Column:
    return text.substr(pos, length).try_cast("int")


def parse_day_first(c: ColumnOrName, strip: bool = True) -> Column:
    """Parse ``dd-MM-yyyy HH:mm`` (two-digit fields, four-digit year).

    Surrounding white space is allowed when ``strip`` is true. Unpadded
    fields, trailing seconds, other layouts and impossible dates give NULL.
    One regex match picks out the time (empty when the layout is wrong); the
    fields are then read by position.
    """
    ws = _WS if strip else ""
    core = F.regexp_extract(as_col(c), rf"^{ws}({DAY_FIRST_PATTERN}){ws}\z", 1)
    return F.try_make_timestamp_ntz(
        _int_at(core, 7, 4), _int_at(core, 4, 2), _int_at(core, 1, 2), _int_at(core, 12, 2), _int_at(core, 15, 2), F.lit(0)
    )


def parse_bar_time(c: ColumnOrName) -> Column:
    """Parse a bar time written as ``yyyy.MM.dd HH:mm`` or ``yyyy-MM-dd HH:mm:ss``.

    Both layouts keep year, month, day, hour and minute at the same places;
    only the second has seconds.
    """
    core = F.regexp_extract(as_col(c), rf"^({BAR_DOTTED_PATTERN}|{BAR_ISO_PATTERN})\z", 1)
    secs = F.when(F.length(core) == 19, _int_at(core, 18, 2)).otherwise(F.lit(0))
    return F.try_make_timestamp_ntz(
        _int_at(core, 1, 4), _int_at(core, 6, 2), _int_at(core, 9, 2), _int_at(core, 12, 2), _int_at(core, 15, 2), secs
    )
