"""Grouped statistics that scale: exact and approximate medians, modes, and
small fitted results brought to the driver only when their size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from steerage.functions.columns import is_known

# Largest fitted table (medians per group, vocabularies) that is brought to
# the driver and broadcast; anything larger is joined with a shuffle.
MAX_BROADCAST_ROWS = 100_000


def collect_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> list[Row] | None:
    """Collect ``df`` if it has at most ``max_rows`` rows, else return None.

    Reads at most ``max_rows + 1`` rows, so the check itself stays cheap.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return rows


def materialize_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """Evaluate a small fitted table once and keep it as a local relation.

    Returns None when the table is larger than ``max_rows``; the caller then
    keeps the distributed DataFrame and joins with a shuffle.
    """
    rows = collect_bounded(df, max_rows)
    if rows is None:
        return None
    return df.sparkSession.createDataFrame(rows, df.schema)


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Many-to-one join to a fitted lookup table.

    The lookup side is broadcast only after its row count was checked against
    ``max_rows``; beyond that it is an ordinary shuffle join (which adaptive
    execution may still turn into a broadcast at run time).
    """
    local = materialize_small(small, max_rows)
    if local is not None:
        return big.join(F.broadcast(local), list(on), how)
    return big.join(small, list(on), how)


#: Accuracy of the sketch that brackets a median: ranks are off by n / SKETCH at most.
SKETCH = 10_000


def exact_group_median(
    df: DataFrame, keys: Sequence[str], value: str, median_col: str = "median", count_col: str = "n_known"
) -> DataFrame:
    """Exact median of the known (non-null, non-NaN) values of ``value`` per group.

    For an even count it is the mean of the two middle values. A mergeable
    quantile sketch first gives two values per group that the middle must lie
    between. A second pass counts what is below them and how often each value
    between them occurs, so only about one value in two thousand is shuffled and
    put in order, however large a group is. Groups without a known value are
    absent from the result.
    """
    keys = list(keys)
    known = df.where(is_known(value)).select(*keys, F.col(value).alias("_value"))
    margin = 3.0 / SKETCH
    ends = F.percentile_approx("_value", [0.5 - margin, 0.5 + margin], SKETCH)
    brackets = known.groupBy(*keys).agg(ends.alias("_ends"), F.count(F.lit(1)).alias("_n"))
    brackets = brackets.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_ends")[0].alias("_low"), F.col("_ends")[1].alias("_high"), "_n")
    local = materialize_small(brackets)
    same_group = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    near = known.join(brackets if local is None else F.broadcast(local), same_group).where(F.col("_value") <= F.col("_high"))
    # All values below the bracket count as one.
    counts = near.groupBy(*keys, F.when(F.col("_value") >= F.col("_low"), F.col("_value")).alias("_value")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.first("_n").alias("_n")
    )
    upto = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_cnt").over(upto))
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor(F.col("_n") / 2) + 1
    picked = ranked.groupBy(*keys).agg(
        F.first("_n").alias(count_col),
        F.min(F.when(F.col("_cum") >= lower, F.col("_value"))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= upper, F.col("_value"))).alias("_hi"),
    )
    return picked.select(*keys, count_col, ((F.col("_lo") + F.col("_hi")) / 2).alias(median_col))


def exact_median(df: DataFrame, value: str) -> float | None:
    """Exact median of the known values of one column over all rows."""
    rows = exact_group_median(df.withColumn("_all", F.lit(1)), ["_all"], value).collect()
    return rows[0]["median"] if rows else None


def approx_group_median(
    df: DataFrame, keys: Sequence[str], value: str, relative_error: float = 0.001,
    median_col: str = "approx_median", count_col: str = "n_known",
) -> DataFrame:
    """Approximate median per group with a rank error of ``relative_error * n``.

    ``percentile_approx`` keeps a mergeable quantile sketch, so it runs as a
    partial aggregate and handles groups of any size; the answer is always one
    of the group's values. Groups without a known value get a null median.
    """
    accuracy = int(round(1.0 / relative_error))
    known = F.when(is_known(value), F.col(value))
    return df.groupBy(*keys).agg(
        F.count(known).alias(count_col),
        F.percentile_approx(known, 0.5, accuracy).alias(median_col),
    )


def most_frequent(df: DataFrame, column: str) -> object | None:
    """The most frequent non-null value of ``column``; ties go to the smallest.

    Counting per value is a partial aggregate; only the winner reaches the
    driver.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    rows = counts.orderBy(F.desc("count"), F.asc(column)).limit(1).collect()
    return rows[0][column] if rows else None
