"""Per-series window operators.

Every window is partitioned by the series keys (a plant, a session), so one
series is ordered inside one task and nothing is ordered globally. Series are
bounded by their time span (a plant-year is about 8,760 hourly rows), and the
data grows by adding series, so each task's share stays bounded as the tables
grow. Windows sharing one partitioning and ordering are planned as one
exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from solvolt.functions.timefn import epoch_seconds


def ordered(keys: Sequence[str], order: str = "ts") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def running(keys: Sequence[str], order: str = "ts") -> WindowSpec:
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys)


def row_index(keys: Sequence[str], order: str = "ts") -> Column:
    """0-based position of the row within its series."""
    return (F.row_number().over(ordered(keys, order)) - 1).cast("long")


def forward_fill(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str = "ts") -> DataFrame:
    """Carry each column's last non-NULL value forward without limit, then 0."""
    w = running(keys, order)
    return df.withColumns(
        {c: F.coalesce(F.last(F.col(c), ignorenulls=True).over(w), F.lit(0.0)) for c in cols}
    )


def lags(df: DataFrame, keys: Sequence[str], col: str, offsets: Sequence[int], fmt: str, order: str = "ts") -> DataFrame:
    """``col`` of the row ``k`` rows earlier in the series, for each ``k`` (rows, not hours)."""
    w = ordered(keys, order)
    return df.withColumns({fmt.format(k): F.lag(F.col(col), k).over(w) for k in offsets})


def lags_by_time(df: DataFrame, keys: Sequence[str], col: str, hours: Sequence[int], fmt: str, order: str = "ts") -> DataFrame:
    """``col`` exactly ``k`` hours earlier, for each ``k``; NULL where the series has no row at that time."""
    w = Window.partitionBy(*keys).orderBy(epoch_seconds(F.col(order)).cast("long"))
    return df.withColumns({fmt.format(k): F.max(F.col(col)).over(w.rangeBetween(-3600 * k, -3600 * k)) for k in hours})


def rolling_mean(keys: Sequence[str], col: str, n: int = 3, order: str = "ts") -> Column:
    """Mean over the row and up to ``n - 1`` rows before it."""
    return F.avg(F.col(col)).over(ordered(keys, order).rowsBetween(-(n - 1), 0))


def prior_rolling_mean(keys: Sequence[str], col: str, n: int = 3, order: str = "ts") -> Column:
    """Mean over up to ``n`` rows before the row, excluding it; NULL for the first row."""
    return F.avg(F.col(col)).over(ordered(keys, order).rowsBetween(-n, -1))


def rolling_std(keys: Sequence[str], col: str, n: int = 3, order: str = "ts") -> Column:
    """Sample standard deviation over a full frame of ``n`` rows; NULL until the frame is full."""
    w = ordered(keys, order).rowsBetween(-(n - 1), 0)
    return F.when(F.count(F.col(col)).over(w) == n, F.stddev_samp(F.col(col)).over(w))
