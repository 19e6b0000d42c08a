"""Shared pieces of the corpus operators: reading tables and cutting lineage."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from steerage.session import shared_dir


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def file_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file's content: from the driver's disk, or through Spark if the
    path names a file system."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).head().content)
    with open(path, "rb") as file:
        return file.read()


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` that all executors can reach."""
    return os.path.join(shared_dir(spark), "corpus", job, uuid.uuid4().hex)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps read
    the files, so lost executors cost no recomputation."""
    spark = df.sparkSession
    folder = fresh_dir(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys``, regrouped so that no group is cut between two
    frames. Only the last group of a batch waits for the next batch."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[keys].iloc[-1]
        differs = (batch[keys] != last).any(axis=1).to_numpy().nonzero()[0]
        cut = int(differs[-1]) + 1 if len(differs) else 0
        if waiting and (cut or (waiting[-1][keys].iloc[-1] != last).any()):
            yield pd.concat([*waiting, batch.iloc[:cut]], ignore_index=True)
            waiting = []
        elif cut:
            yield batch.iloc[:cut]
        waiting.append(batch.iloc[cut:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)
