"""Moving creation times back by a repeatable random amount (demo data spread)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditflow.functions.randomness import uniform

MICROS_PER_DAY = 86_400_000_000


def shift_back(ts: Column | str, days: int, seed: int, *row_id: Column | str) -> Column:
    """``ts`` minus a uniform random duration in [0, ``days``), fractions of a day included.

    The draw depends only on ``seed`` and ``row_id``, so the result lies in
    (ts - days, ts] and is the same however the rows are partitioned.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    span = F.floor(uniform("created-shift", seed, *row_id) * F.lit(days * MICROS_PER_DAY))
    return F.timestamp_micros(F.unix_micros(ts_col) - span.cast("bigint"))
