"""Category codes for vocabularies of any size.

``encode.Vocabulary`` turns its values into literal expressions, which suits up to
some thousand of them. Here the vocabulary stays a table: its values are put in
order by range over all tasks and numbered there, and codes reach the rows by
joins. Frequent values are joined by a broadcast of bounded size, so no task has to
take all the rows of one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from steerage import recipe as R
from steerage.operators.running import running_totals
from steerage.operators.stats import MAX_BROADCAST_ROWS


def value_codes(df: DataFrame, columns: Sequence[str] = R.CATEGORICAL_FEATURES) -> DataFrame:
    """Every value of each column with its code: feature, value (as text), code
    (from 0, whole numbers by size and texts by code point) and rows (how many hold
    it). Nulls have no code."""

    def entry(name: str) -> F.Column:
        whole = isinstance(df.schema[name].dataType, IntegerType | LongType)
        number = F.col(name).cast("long") if whole else F.lit(0).cast("long")
        return F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value"), number.alias("number"))

    pairs = df.select(F.explode(F.array(*[entry(name) for name in columns])).alias("p")).select("p.*").where("value IS NOT NULL")
    counted = pairs.groupBy("feature", "value", "number").agg(F.count(F.lit(1)).alias("rows"), F.lit(1).cast("long").alias("code"))
    numbered = running_totals(counted, ["feature"], ["number", "value"], ["code"])
    return numbered.select("feature", "value", (F.col("code") - 1).alias("code"), "rows")


def with_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str] = R.CATEGORICAL_FEATURES, unseen: int = -1, frequent: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with each of the columns replaced by its code (long), ``unseen`` for
    nulls and for values without one. The ``frequent`` commonest values are broadcast."""
    for name in columns:
        own = codes.where(F.col("feature") == name).select(F.col("value").alias("_value"), F.col("code").alias("_code"), "rows")
        common = own.orderBy(F.desc("rows"), "_value").limit(frequent).select(F.col("_value").alias("_often"), F.col("_code").alias("_known"))
        met = df.join(F.broadcast(common), F.col(name).cast("string") == F.col("_often"), "left")
        # Rows that have their code or need none are spread evenly and find nothing.
        settled = F.col("_known").isNotNull() | F.col(name).isNull()
        part = F.when(settled, F.pmod(F.xxhash64(*df.columns), F.lit(1_000_000)) + 1).otherwise(0).cast("long")
        rest = own.select("_value", "_code", F.lit(0).cast("long").alias("_part"))
        found = met.withColumn("_own", part).join(rest, (F.col("_own") == F.col("_part")) & (F.col(name).cast("string") == F.col("_value")), "left")
        code = F.coalesce("_known", "_code", F.lit(unseen)).cast("long").alias(name)
        df = found.select(*[code if column == name else column for column in df.columns])
    return df
