"""Keys derived from ids and paths: teams of consecutive ids, batch days, keyed draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.text import col_of

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

TEAM_SIZE = 5
TEAM_ORIGIN = 1


def bucket_of(id_col: Column | str, size: int = TEAM_SIZE, origin: int = TEAM_ORIGIN) -> Column:
    """``(id - origin) / size`` truncated toward zero, as BIGINT.

    With the defaults, ids 1..5 form team 0 and 6..10 team 1, while -3..0 also fall in team 0
    and -8..-4 in team -1. The subtraction runs in 64-bit arithmetic whenever it cannot
    overflow and in exact decimal arithmetic for the few ids at the edge of the range.
    """
    if size <= 0:
        raise ValueError("size must be positive")
    x = col_of(id_col)
    lo = max(LONG_MIN, LONG_MIN + origin)
    hi = min(LONG_MAX, LONG_MAX + origin)
    fast = F.call_function("div", x - F.lit(origin), F.lit(size))
    exact = F.call_function("div", x.cast("decimal(21,0)") - F.lit(origin), F.lit(size))
    return F.when((x >= F.lit(lo)) & (x <= F.lit(hi)), fast).otherwise(exact).cast("bigint")


def team_of(id_col: Column | str) -> Column:
    """Team of five consecutive ids: ``(id - 1) / 5`` truncated toward zero."""
    return bucket_of(id_col, TEAM_SIZE, TEAM_ORIGIN)


def batch_day_of(file_col: Column | str) -> Column:
    """The batch day named in a score file path ``scores/<yyyy-mm-dd>/...`` as DATE."""
    day = F.regexp_extract(col_of(file_col), r"(?:^|/)scores/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.when(day != "", day.try_cast("date"))


def uniform_int(low: int = 0, high: int = 100, seed: int | None = None) -> Column:
    """An independent uniform integer in ``low..high``, both ends inclusive, per row."""
    if high < low:
        raise ValueError("high must be >= low")
    u = F.rand(seed) if seed is not None else F.rand()
    return (F.lit(low) + F.floor(u * F.lit(high - low + 1))).cast("int")


def keyed_int(key: Column | str, low: int = 0, high: int = 100, seed: int = 0) -> Column:
    """A uniform integer in ``low..high`` that depends only on ``(seed, key)``.

    Equal keys get equal values however the input is split or ordered, so reruns agree.
    """
    if high < low:
        raise ValueError("high must be >= low")
    h = F.xxhash64(F.lit(seed).cast("bigint"), col_of(key))
    return (F.lit(low) + F.pmod(h, F.lit(high - low + 1))).cast("int")


def unit_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A reproducible pseudo-random number in [0, 1) from the given columns and a seed."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[col_of(c) for c in cols])
    return F.shiftright(h, 11).cast("double") / F.lit(float(2**53)) + F.lit(0.5)
