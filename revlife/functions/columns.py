"""Scalar column expressions.

Each function returns a Column built only from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text written by dumps: 2020-10-12T18:47:03Z. The offset pattern
# accepts the Z designator and explicit offsets.
DUMP_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Strict shape of a dump timestamp, checked before parsing.
DUMP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_registered(username: str | Column = "username") -> Column:
    """True when the username has non-zero length; NULL and empty give False.

    A name of one space counts as registered: only its length is tested.
    """
    return F.coalesce(F.length(_col(username)) > 0, F.lit(False))


def contributor_name(username: str | Column = "username", ip: str | Column = "ip") -> Column:
    """Username when registered, otherwise the IP; NULL when there is neither."""
    u = _col(username)
    return F.when(F.length(u) > 0, u).otherwise(_col(ip))


def epoch_seconds(ts: str | Column = "ts") -> Column:
    """Whole epoch seconds of a timestamp (NULL stays NULL)."""
    return F.unix_seconds(_col(ts).cast("timestamp"))


def live_seconds(start_s: str | Column, end_s: str | Column, snapshot_s: int) -> Column:
    """Seconds a revision lived: until its successor, else until the snapshot.

    NULL when the start is unknown. A start after the snapshot with no
    successor gives a negative value, which is kept.
    """
    return F.coalesce(_col(end_s), F.lit(snapshot_s).cast("long")) - _col(start_s)


def parse_dump_time(raw: str | Column) -> Column:
    """Parse dump timestamp text as UTC; unparseable text gives NULL."""
    return F.try_to_timestamp(_col(raw), F.lit(DUMP_TIME_FORMAT))


def is_valid_dump_time(raw: str | Column) -> Column:
    """True for text of the exact form YYYY-MM-DDTHH:MM:SSZ naming a real time."""
    r = _col(raw)
    return F.coalesce(
        r.rlike(DUMP_TIME_PATTERN)
        & F.try_to_timestamp(r, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")).isNotNull(),
        F.lit(False),
    )


def equal_width_bin(x: str | Column, mn: str | Column, mx: str | Column, bins: int) -> Column:
    """Equal-width bin index in [0, bins), computed in doubles.

    The maximum falls into the last bin, and every value gets bin 0 when all
    values are equal.
    """
    xv, lo, hi = _col(x).cast("double"), _col(mn).cast("double"), _col(mx).cast("double")
    raw = F.floor((xv - lo) * F.lit(float(bins)) / (hi - lo))
    return (
        F.when(hi == lo, F.lit(0))
        .otherwise(F.least(F.lit(bins - 1).cast("long"), raw))
        .cast("int")
    )
