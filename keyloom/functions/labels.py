"""Column expressions that derive labels and codes: decades, months, UTC times, recodes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade_label(year) -> Column:
    """``'1990-2000'`` for 1999: L-(L+10) with L = 10 * floor(year / 10); null stays null."""
    y = _col(year)
    low = y - F.pmod(y, F.lit(10))
    return F.concat(low.cast("string"), F.lit("-"), (low + 10).cast("string"))


def year_month_label(year, month) -> Column:
    """``'2014-03'`` for (2014, 3); null when either part is null."""
    y, m = _col(year), _col(month)
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%d-%02d", y, m))


def day_label(year, month, day) -> Column:
    """``'2014-03-07'`` for (2014, 3, 7); null when any part is null."""
    y, m, d = _col(year), _col(month), _col(day)
    return F.when(
        y.isNotNull() & m.isNotNull() & d.isNotNull(),
        F.format_string("%04d-%02d-%02d", y, m, d),
    )


def _epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch (floored), independent of the session time zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000))


def utc_seconds_label(epoch_seconds) -> Column:
    """Format whole epoch seconds as UTC ``yyyy-MM-dd HH:mm:ss``.

    Built from integer arithmetic, so the result does not depend on the
    session time zone.
    """
    s = _col(epoch_seconds)
    days = F.floor(s / F.lit(86400))
    sod = s - days * F.lit(86400)
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(days.cast("int")).cast("string"),
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )


def utc_timestamp_label(ts) -> Column:
    """A timestamp as UTC ``yyyy-MM-dd HH:mm:ss`` (fraction dropped)."""
    return utc_seconds_label(_epoch_seconds(ts))


def utc_hour_label(ts) -> Column:
    """A timestamp truncated to its UTC hour, as ``yyyy-MM-dd HH:00:00``."""
    s = _epoch_seconds(ts)
    return utc_seconds_label(s - F.pmod(s, F.lit(3600)))


def window_end_seconds(ts, length_seconds: int) -> Column:
    """End (epoch seconds) of the epoch-aligned tumbling window holding ``ts``.

    A time exactly on a boundary opens the next window: 00:00:05 falls in the
    window ending 00:00:10.
    """
    s = _epoch_seconds(ts)
    return s - F.pmod(s, F.lit(length_seconds)) + F.lit(length_seconds)


def recode(c, mapping: dict, default=None, keep_unmapped: bool = False) -> Column:
    """Map values through ``mapping``; unmapped values (null included) get ``default``
    or, with ``keep_unmapped``, stay as they are."""
    c = _col(c)
    expr = None
    for source, target in mapping.items():
        cond = c == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    fallback = c if keep_unmapped else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def truncate_to_int(c) -> Column:
    """A float value as INT, truncated toward zero (290.0 -> 290, -1.9 -> -1)."""
    return _col(c).cast("float").cast("int")
