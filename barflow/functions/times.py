"""Instants, exchange-local wall clocks and offset text.

Every expression here is independent of ``spark.sql.session.timeZone``:
instants are handled as epoch microseconds, and local wall clocks come from
``from_utc_timestamp``, whose result holds the local wall clock as if it were UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bar time text as producers write it, '2024-03-11 09:30:00-04:00', and its ISO
# 8601 variants: a T before the time, fractions of a second, an offset without colon.
OFFSET_TEXT_PATTERN = "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS][XXX][XX]"
ENDS_WITH_OFFSET = r"(Z|[+-]\d\d:?\d\d)$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_offset_text(text) -> Column:
    """Offset-bearing text to the instant it names; NULL when unparsable."""
    parsed = F.try_to_timestamp(_col(text), F.lit(OFFSET_TEXT_PATTERN))
    return F.when(_col(text).rlike(ENDS_WITH_OFFSET), parsed)


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def local_wall_micros(ts, tz) -> Column:
    """Epoch microseconds of the wall clock in zone ``tz`` at instant ``ts``."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), _col(tz)))


def local_date(ts, tz) -> Column:
    """The calendar date in zone ``tz`` (clock changes applied) of instant ``ts``."""
    return F.date_from_unix_date(
        F.floor(local_wall_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def local_offset_text(ts, tz) -> Column:
    """Instant ``ts`` as 'yyyy-MM-dd HH:mm:ss+hh:mm' in zone ``tz``.

    The offset is the zone's at that instant and always carries a sign, so UTC
    prints '+00:00' (never 'Z') and the text parses back to the same instant.
    """
    wall = local_wall_micros(ts, tz)
    day = F.floor(wall / F.lit(MICROS_PER_DAY))
    second_of_day = F.floor((wall - day * F.lit(MICROS_PER_DAY)) / F.lit(1_000_000))
    offset_min = F.floor((wall - F.unix_micros(_col(ts))) / F.lit(MICROS_PER_MINUTE))
    abs_off = F.abs(offset_min)
    return F.when(
        _col(ts).isNotNull(),
        F.concat(
            F.date_from_unix_date(day.cast("int")).cast("string"),
            F.lit(" "),
            _two(F.floor(second_of_day / 3600)),
            F.lit(":"),
            _two(F.floor(second_of_day / 60) % 60),
            F.lit(":"),
            _two(second_of_day % 60),
            F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+")),
            _two(F.floor(abs_off / 60)),
            F.lit(":"),
            _two(abs_off % 60),
        ),
    )


def floor_to_minutes(ts, minutes: int) -> Column:
    """Start of the ``minutes``-long interval, counted from midnight UTC, holding ``ts``."""
    width = minutes * MICROS_PER_MINUTE
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(width)) * F.lit(width))


def day_bucket(ts) -> Column:
    """Whole UTC days since the epoch; NULL for a NULL instant."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY))
