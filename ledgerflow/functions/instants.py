"""Run instants: parsing ISO-8601 stamps and deriving UTC calendar parts.

Source extracts carry their run stamp as text such as
``2026-03-02T19:00:00+03:00``.  A stamp is an instant; the same run may be
written with different offsets.  Everything here is independent of the
session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time with optional seconds and fraction, and a mandatory offset: Z, +hh, +hhmm or +hh:mm.
ISO_INSTANT_PATTERN = r"\A(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?(?:(Z)|([+-]\d{2})(?::?(\d{2}))?)\z"
# The form without omissions, which Spark casts as it is; nearly all stamps have it.
COMPLETE_INSTANT_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(stamp: str | Column) -> Column:
    """Stamp text read as an ISO-8601 instant with its offset; NULL if it does not parse."""
    c = _col(stamp)
    part = lambda group, default: F.when(F.regexp_extract(c, ISO_INSTANT_PATTERN, group) == "", default).otherwise(
        F.regexp_extract(c, ISO_INSTANT_PATTERN, group))
    spelled_out = F.concat(part(1, ""), part(2, ":00"), part(4, "+00"), F.lit(":"), part(5, "00"))
    return (F.when(c.rlike(COMPLETE_INSTANT_PATTERN), c.try_cast("timestamp"))
            .when(c.rlike(ISO_INSTANT_PATTERN), spelled_out.try_cast("timestamp")))


def to_utc(run: str | datetime) -> datetime:
    """A run instant given as ISO text or an aware datetime, as an aware UTC datetime."""
    if isinstance(run, str):
        run = datetime.fromisoformat(run.replace("Z", "+00:00"))
    if run.tzinfo is None:
        raise ValueError("a run instant needs an explicit offset")
    return run.astimezone(timezone.utc)


def instant_literal(run: str | datetime) -> Column:
    """A timestamp literal for the instant, built from epoch microseconds."""
    return F.timestamp_micros(F.lit(instant_micros(run)))


def stamp_prefilter(stamp: str | Column, run: str | datetime) -> Column:
    """A cheap superset test on stamp text that Parquet can evaluate at the scan.

    Any offset keeps the local date within one day of the UTC date, so a stamp
    of the instant starts with one of three date prefixes.  The exact test on
    the parsed instant follows; this only lets row groups be skipped.
    """
    c = _col(stamp)
    utc = to_utc(run)
    days = [(utc + timedelta(days=d)).strftime("%Y-%m-%d") for d in (-1, 0, 1)]
    cond = c.startswith(days[0])
    for day in days[1:]:
        cond = cond | c.startswith(day)
    return cond


def stamped_at(stamp: str | Column, run: str | datetime) -> Column:
    """True when the stamp text denotes the run instant."""
    return stamp_prefilter(stamp, run) & (parse_instant(stamp) == instant_literal(run))


def utc_parts(ts: str | Column) -> dict[str, Column]:
    """Integer ``year, month, day, hour`` of a timestamp in UTC, whatever the session zone."""
    secs = F.unix_seconds(_col(ts))
    date = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int"),
    }


def instant_micros(run: str | datetime) -> int:
    """Microseconds from 1970 to the instant."""
    return (to_utc(run) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def utc_partition_values(run: str | datetime) -> dict[str, int]:
    """The ``year, month, day, hour`` partition values of a run, computed in Python."""
    utc = to_utc(run)
    return {"year": utc.year, "month": utc.month, "day": utc.day, "hour": utc.hour}


def table_suffix(run: str | datetime) -> str:
    """``YYYYMMDD_UTCHH`` for the run's UTC date and hour."""
    utc = to_utc(run)
    return utc.strftime("%Y%m%d") + "_UTC" + utc.strftime("%H")
