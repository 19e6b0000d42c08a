"""Writers for prediction files and result tables.

Prediction files are CSV with the header ``PassengerId,Survived`` and no index
column, one folder per run (and model) through ``partitionBy``: each task
writes its own part files, so no single task funnels a whole run. Tables are
Parquet. Every write goes through Spark's commit protocol, so a failed job
leaves no partial output behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from steerage import recipe as R

PREDICTION_SCHEMA = StructType([StructField(R.ID, LongType()), StructField(R.LABEL, IntegerType())])

_PARTITION_TYPES = {"run_id": LongType(), "model": StringType()}


def write_predictions(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write ``PassengerId,Survived`` CSV files, one folder per value of ``by``.

    Fails if ``path`` exists: nothing already there is replaced.
    """
    writer = df.select(*by, R.ID, R.LABEL).write.mode("errorifexists").option("header", True)
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)


def read_predictions(spark: SparkSession, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Read prediction files written by ``write_predictions``."""
    fields = [StructField(c, _PARTITION_TYPES.get(c, StringType())) for c in by]
    schema = StructType(list(PREDICTION_SCHEMA.fields) + fields)
    df = spark.read.schema(schema).option("header", True).csv(path)
    return df.select(*by, R.ID, R.LABEL)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table; fails if ``path`` exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
