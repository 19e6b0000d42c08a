"""Manifest ingestion from a stream of raw lines.

A file's lines may arrive over many micro-batches, its header after some of
its data. Each micro-batch appends its lines to a landing table partitioned
by file_id, then re-parses every file it touched from the landing table and
replaces those files' partitions of the parsed table (dynamic partition
overwrite). Each touched file also gets a marker row, so its partition is
replaced even when a re-parse yields no passenger or quarantine rows. A
replayed batch appends copies to the landing table, which readers drop
(``(file_id, line_no)`` identifies a line), and rewrites the same
partitions, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.session import path_exists
from steerage.sources import manifest
from steerage.streaming.common import run_until_drained


def _landing(out: str) -> str:
    return os.path.join(out, "landing")


def _parsed(out: str) -> str:
    return os.path.join(out, "parsed")


def ingest_batch(batch: DataFrame, out: str) -> None:
    """Land one micro-batch of lines and re-parse the files it touched."""
    spark = batch.sparkSession
    lines = batch.select("file_id", "line_no", "line")
    lines.write.mode("append").partitionBy("file_id").parquet(_landing(out))
    if lines.isEmpty():
        return
    touched = lines.select(F.col("file_id").cast("long")).distinct()
    landed = (
        spark.read.schema(manifest.LINES_SCHEMA)
        .parquet(_landing(out))
        .join(touched, "file_id", "left_semi")
        .dropDuplicates(["file_id", "line_no"])
    )
    parsed = manifest.parse_lines(landed).withColumn(
        "kind", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    markers = landed.select("file_id").distinct().withColumn("kind", F.lit("file"))
    rows = parsed.unionByName(markers, allowMissingColumns=True)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_id")
        .parquet(_parsed(out))
    )


def run_stream_ingest(lines_stream: DataFrame, out: str, checkpoint: str) -> None:
    run_until_drained(lines_stream, checkpoint, lambda b, i: ingest_batch(b, out), output_mode="append")


def read_ingested(spark, out: str) -> tuple[DataFrame, DataFrame]:
    """(passenger rows, quarantined lines) as of the last processed batch."""
    if not path_exists(spark, _parsed(out)):  # no batch has been written yet
        return (
            spark.createDataFrame([], manifest.PASSENGER_SCHEMA),
            spark.createDataFrame([], manifest.QUARANTINE_SCHEMA),
        )
    parsed = spark.read.parquet(_parsed(out))
    passengers = parsed.where(F.col("kind") == "accepted").select(
        *[F.col(f.name).cast(f.dataType) for f in manifest.PASSENGER_SCHEMA.fields]
    )
    quarantine = parsed.where(F.col("kind") == "rejected").select(
        *[F.col(f.name).cast(f.dataType) for f in manifest.QUARANTINE_SCHEMA.fields]
    )
    return passengers, quarantine
