"""Time expressions that do not depend on the session time zone.

Window bounds, dates and minutes are computed with integer arithmetic on
epoch microseconds or milliseconds, so a job gives the same answer whatever
``spark.sql.session.timeZone`` says.  Everything stays a JVM expression and
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MILLIS_PER_DAY = 86_400_000

# Largest magnitude of epoch milliseconds whose microseconds fit a long.
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(value: Column | str, step: int) -> Column:
    """Largest multiple of ``step`` that is <= ``value`` (exact, on longs); null below the range of a long."""
    v = _col(value)
    return F.try_subtract(v, F.pmod(v, F.lit(step)))


def millis_to_timestamp(millis: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null when outside the timestamp range."""
    m = _col(millis)
    return F.when(
        m.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), F.timestamp_millis(m)
    )


def floor_timestamp(ts: Column | str, step_us: int) -> Column:
    """Truncate a timestamp to a multiple of ``step_us`` since the epoch."""
    return F.timestamp_micros(floor_to(F.unix_micros(_col(ts)), step_us))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = floor_to(F.unix_micros(_col(ts)), MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_date_of_millis(millis: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds; null when outside the timestamp range."""
    m = _col(millis)
    days = floor_to(m, MILLIS_PER_DAY) / F.lit(MILLIS_PER_DAY)
    return F.when(
        m.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), F.date_from_unix_date(days.try_cast("int"))
    )


def utc_date_start(date_col: Column | str) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(
        F.unix_date(_col(date_col)).cast("long") * F.lit(MICROS_PER_DAY)
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later`` with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(
        float(MICROS_PER_SECOND)
    )


def format_utc_millis(ts: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC.

    The text is assembled from the UTC calendar fields derived by epoch
    arithmetic, so it is correct in any session time zone.
    """
    t = _col(ts)
    micros = F.unix_micros(t)
    day_start = floor_to(micros, MICROS_PER_DAY)
    date = F.date_from_unix_date((day_start / F.lit(MICROS_PER_DAY)).cast("int"))
    in_day = micros - day_start
    hh = (in_day / F.lit(3_600_000_000)).cast("long")
    mm = (F.pmod(in_day, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("long")
    ss = (F.pmod(in_day, F.lit(60_000_000)) / F.lit(1_000_000)).cast("long")
    ms = (F.pmod(in_day, F.lit(1_000_000)) / F.lit(1000)).cast("long")
    return F.concat(
        F.date_format(date, "yyyy-MM-dd"),
        F.lit(" "),
        F.lpad(hh.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(mm.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(ss.cast("string"), 2, "0"),
        F.lit("."),
        F.lpad(ms.cast("string"), 3, "0"),
    )


# yyyy-MM-dd HH:mm:ss with an optional fraction of one to six digits.
UTC_DATETIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?\z"
)


def parse_utc_datetime(text: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as a UTC instant; null if it does not read.

    Impossible dates (February 30th, hour 24, second 60) give null.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, UTC_DATETIME_PATTERN, i).cast("int")

    fraction = F.regexp_extract(t, UTC_DATETIME_PATTERN, 7)
    seconds = part(6).cast("decimal(8,6)") + F.when(
        fraction != "", F.concat(F.lit("0"), fraction).cast("decimal(8,6)")
    ).otherwise(F.lit(0).cast("decimal(8,6)"))
    valid = t.rlike(UTC_DATETIME_PATTERN) & (part(4) < 24) & (part(5) < 60) & (
        part(6) < 60
    )
    return F.when(
        valid,
        F.try_make_timestamp(
            part(1), part(2), part(3), part(4), part(5), seconds, F.lit("UTC")
        ),
    )
