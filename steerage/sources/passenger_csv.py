"""Read passenger CSV files, each by the column order of its own header.

Fields may be quoted, with a doubled quote standing for one, and may then hold
commas and line breaks. The empty string and the usual missing-value tokens
become null (numbers are trimmed of spaces first). Unknown columns are dropped
and absent ones are null, as are the fields that a short line lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from steerage.operators.stats import lookup_join
from steerage.sources.manifest import DECIMAL, INTEGER, MANIFEST_COLUMNS, NULL_TOKENS, REQUIRED, clean_line, split_fields


def _names(fields: Column) -> Column:
    return F.transform(fields, lambda f: F.regexp_replace(f, '^"|"$', ""))


def _is_header(names: Column) -> Column:
    return F.forall(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: F.array_contains(names, c))


def parse_passenger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the CSV files at ``path`` (a file, folder or glob, with all
    folders below it): ``file``, its ``fields`` as text, the typed passenger
    columns, and ``reason``, which is null for a line that can be used.

    A line with a field that should be a number but is not has the reason
    ``not_a_number``; the lines of a file without a header have ``bad_header``.
    Fails if there is no file with a header.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    # A header names all required columns, which no other line does.
    lines = reader.text(path).where(F.col("value").contains(REQUIRED[0]))
    found = lines.select(F.col("_metadata.file_path").alias("file"), _names(split_fields(clean_line(F.col("value"), F.lit(1)))).alias("header"))
    headers = found.where(_is_header(F.col("header"))).groupBy("file").agg(F.first("header").alias("header"))
    width = headers.agg(F.max(F.size("header"))).first()[0]
    if width is None:
        raise ValueError(f"no passenger file with a header at {path}")
    # Where each column is in a file (0: absent) is found once a file, not once a line.
    places = headers.select("file", *[F.array_position("header", F.lit(name)).cast("int").alias(f"_at_{name}") for name, _ in MANIFEST_COLUMNS])

    slots = [f"c{i}" for i in range(width)]
    quoting = {"quote": '"', "escape": '"', "multiLine": True, "emptyValue": ""}
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    raw = reader.options(**quoting, **keep_spaces).schema(", ".join(f"{c} string" for c in slots)).csv(path)
    rows = raw.select(F.col("_metadata.file_path").alias("file"), F.array(*slots).alias("fields"))
    names = F.transform("fields", lambda f: F.regexp_replace(F.coalesce(f, F.lit("")), "^\ufeff", ""))
    # Looking at every name takes long, and few lines need it.
    rows = rows.where(~(F.concat_ws(",", "fields").contains(REQUIRED[0]) & _is_header(names)))
    joined = lookup_join(rows, places, ["file"])

    present = []
    for name, dtype in MANIFEST_COLUMNS:
        place = F.col(f"_at_{name}")
        text = F.when(place > 0, F.try_element_at("fields", place))
        text = text if isinstance(dtype, StringType) else F.trim(text)
        present.append(F.when(~text.isin(*NULL_TOKENS), text).alias(name))
    cleaned = joined.select("file", "fields", F.col(f"_at_{REQUIRED[0]}").isNull().alias("_headless"), *present)
    typed, unreadable = [], F.lit(False)
    for name, dtype in MANIFEST_COLUMNS:
        if isinstance(dtype, StringType):
            typed.append(F.col(name))
            continue
        value = F.when(F.col(name).rlike(DECIMAL if isinstance(dtype, DoubleType) else INTEGER), F.col(name).try_cast(dtype))
        unreadable = unreadable | (F.col(name).isNotNull() & value.isNull())
        typed.append(value.alias(name))
    reason = F.when(F.col("_headless"), "bad_header").when(unreadable, "not_a_number")
    return cleaned.select("file", "fields", *typed, reason.alias("reason"))


def read_passenger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed passenger rows of the lines at ``path`` that can be used."""
    return parse_passenger_csv(spark, path).where("reason IS NULL").select(*[name for name, _ in MANIFEST_COLUMNS])
