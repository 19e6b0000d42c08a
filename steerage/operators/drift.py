"""How far the distribution of each feature differs between two parts of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage import recipe as R
from steerage.operators.running import running_totals


def _value_counts(rows: DataFrame, features: Sequence[str], dtype: str) -> DataFrame:
    """Rows of either part per feature and value."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(dtype).alias("value")) for f in features])
    return rows.select(R.PART, F.inline(values)).groupBy("feature", "value").agg(
        F.count_if(F.col(R.PART) == R.TRAIN).alias("train"), F.count_if(F.col(R.PART) == R.PREDICT).alias("predict")
    )


def feature_drift(rows: DataFrame, numeric: Sequence[str] = R.NUMERIC_FEATURES, categorical: Sequence[str] = R.CATEGORICAL_FEATURES) -> DataFrame:
    """One distance from 0 (same shares) to 1 per feature of prepared rows.

    Numeric features: the largest gap between the two parts' cumulative
    shares. Categorical ones: half the sum of the gaps between the shares of
    each value. The distance is null when a part has no rows.
    """
    sizes = rows.agg(F.count_if(F.col(R.PART) == R.TRAIN), F.count_if(F.col(R.PART) == R.PREDICT)).first()
    gap = F.abs(F.try_divide("train", F.lit(sizes[0])) - F.try_divide("predict", F.lit(sizes[1])))
    below = running_totals(_value_counts(rows, numeric, "double"), ["feature"], ["value"], ["train", "predict"])
    numbers = below.groupBy("feature").agg(F.max(gap).alias("distance"))
    shares = _value_counts(rows, categorical, "string").groupBy("feature").agg((F.sum(gap) / 2).alias("distance"))
    return numbers.unionByName(shares)
