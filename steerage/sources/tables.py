"""Readers for the Parquet tables a job works on.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage import recipe as R


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tag_part(df: DataFrame, part: str) -> DataFrame:
    return df.withColumn(R.PART, F.lit(part))


def union_passengers(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Stack labelled ('train') and unlabelled ('predict') rows by column name.

    Rows are copied unchanged, repeats and ids present in both tables included;
    ``Survived`` is null on predict rows. No shuffle: a union of two scans.
    """
    stacked = tag_part(labelled, R.TRAIN).unionByName(
        tag_part(unlabelled, R.PREDICT), allowMissingColumns=True
    )
    ordered = [R.ID, R.PART] + [c for c in R.RAW_COLUMNS if c != R.ID]
    extra = [c for c in stacked.columns if c not in ordered]
    return stacked.select(*ordered, *extra)


def read_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both passenger tables as one DataFrame with a ``part`` column."""
    return union_passengers(
        read_table(spark, base_dir, R.LABELLED), read_table(spark, base_dir, R.UNLABELLED)
    )
