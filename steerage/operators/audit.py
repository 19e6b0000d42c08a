"""Checks on passenger tables: shapes, previews, missing values, the null
gate, value rules, repeated rows and train/predict overlap.

Each check is one aggregate over a scan (partial aggregation map-side), so
its cost grows with the data but never funnels rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from steerage import recipe as R
from steerage.functions import columns as C


class MissingFeaturesError(ValueError):
    """Raised when prepared features still hold missing values."""


def _is_missing(df: DataFrame, name: str, empty_text: bool) -> F.Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(dtype, StringType) and empty_text:
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def missing_counts(df: DataFrame, columns: Sequence[str], empty_text: bool) -> DataFrame:
    """One row per column: rows and missing values, from a single aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_is_missing(df, c, empty_text)).alias(f"_m{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _m{i}" for i, c in enumerate(columns))
    return wide.selectExpr("_rows AS rows", f"stack({len(columns)}, {pairs}) AS (column_name, missing)")


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values (null, NaN, or '') per column of each raw table, by part."""
    out = None
    for part, df in tables.items():
        counts = missing_counts(df, df.columns, empty_text=True).select(
            F.lit(part).alias("part"), "column_name", "rows", F.col("missing").cast("bigint")
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def feature_missing_counts(prepared: DataFrame, features: Sequence[str] = R.FEATURES) -> DataFrame:
    """Missing values (null or NaN) per model feature over all prepared rows."""
    return missing_counts(prepared, features, empty_text=False).select(
        "column_name", F.col("missing").cast("bigint")
    )


def null_gate(prepared: DataFrame, features: Sequence[str] = R.FEATURES) -> DataFrame:
    """Raise if any feature is still missing; otherwise return the counts.

    The counts are one small aggregate, evaluated once; the returned frame is
    a local copy of them.
    """
    counts = feature_missing_counts(prepared, features)
    rows = counts.collect()
    bad = {r["column_name"]: r["missing"] for r in rows if r["missing"] > 0}
    if bad:
        detail = ", ".join(f"{k}={v}" for k, v in bad.items())
        raise MissingFeaturesError(f"features still missing after preparation: {detail}")
    return prepared.sparkSession.createDataFrame(rows, counts.schema)


def passenger_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct ids and column count of each part."""
    out = None
    for part, df in tables.items():
        shape = df.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(R.ID).alias("distinct_ids")
        ).select(F.lit(part).alias("part"), "rows", "distinct_ids", F.lit(len(df.columns)).alias("columns"))
        out = shape if out is None else out.unionByName(shape)
    return out


def passenger_preview(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ids of each part, ranked 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps n
    rows), never a full sort. Ties on the id are broken by the other columns
    so the preview is stable; the rank is a window over the 2n kept rows.
    """
    order = [F.asc_nulls_first(c) for c in R.RAW_COLUMNS]
    tops = None
    for part, df in tables.items():
        if R.LABEL not in df.columns:
            df = df.withColumn(R.LABEL, F.lit(None).cast("int"))
        top = df.select(*R.RAW_COLUMNS).orderBy(*order).limit(n).withColumn("part", F.lit(part))
        tops = top if tops is None else tops.unionByName(top)
    rank = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return tops.select("part", rank.alias("rank"), *R.RAW_COLUMNS)


def train_predict_overlap(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Ids present in both tables with their row counts in each."""
    left = labelled.groupBy(R.ID).agg(F.count(F.lit(1)).alias("labelled_rows"))
    right = unlabelled.groupBy(R.ID).agg(F.count(F.lit(1)).alias("unlabelled_rows"))
    return left.join(right, R.ID, "inner")


def distinct_versions(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (part, distinct passenger row), with its repeat count ``_rows``
    and what is known of its id: ``_id_rows`` and ``_versions`` in the part, whether
    it is ``_in_both`` parts, and ``_first``, true for one version of each id.

    Exact repeats are collapsed by a partial aggregate before any shuffle, so
    a row repeated many times costs one row per task. Grouping compares null
    with null and NaN with NaN as equal. The versions then meet by id once.
    """
    tagged = None
    for part, df in tables.items():
        if R.LABEL not in df.columns:
            df = df.withColumn(R.LABEL, F.lit(None).cast("int"))
        rows = df.select(F.lit(part).alias(R.PART), *R.RAW_COLUMNS)
        tagged = rows if tagged is None else tagged.unionByName(rows)
    versions = tagged.groupBy(R.PART, *R.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_rows")).repartition(R.ID)
    same_id, in_part = Window.partitionBy(R.ID), Window.partitionBy(R.ID, R.PART)
    return versions.withColumns({
        "_id_rows": F.sum("_rows").over(in_part),
        "_versions": F.count(F.lit(1)).over(in_part),
        "_first": F.row_number().over(in_part.orderBy("_rows")) == 1,
        "_in_both": F.min(R.PART).over(same_id) != F.max(R.PART).over(same_id),
    })


def dedupe_report(rows: DataFrame) -> DataFrame:
    """Per (part, id): rows, distinct versions, conflict and presence in both parts,
    from ``marked_duplicates``."""
    return rows.where("_first").select(
        R.PART,
        R.ID,
        F.col("_id_rows").alias("rows"),
        F.col("_versions").alias("versions"),
        (F.col("_versions") > 1).alias("conflict"),
        F.col("_in_both").alias("in_both"),
    )


#: Copies of a row that are made at a time.
_COPIES = 100_000


def marked_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each id and part whose rows are all identical, and, marked as
    ``conflict``, every input row of ids that carry several versions."""
    versions = distinct_versions(tables).withColumn("conflict", F.col("_versions") > 1)
    copies = F.when(F.col("conflict"), F.col("_rows")).otherwise(F.lit(1))
    stretches = versions.withColumn("_copies", copies).withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"), F.lit(_COPIES).cast("long"))))
    rows = stretches.withColumn("_copy", F.explode(F.sequence("_from", F.least("_copies", F.col("_from") + (_COPIES - 1)))))
    return rows.withColumn("_first", F.col("_first") & (F.col("_copy") == 1)).drop("_rows", "_copies", "_from", "_copy")


# Value rules checked on every passenger row, in report order.
VALIDATION_RULES = (
    "age_out_of_range", "age_nan", "fare_nan", "fare_negative", "bad_pclass", "bad_sex",
    "bad_survived", "bad_embarked", "blank_text", "name_missing", "no_title",
)


def _blank(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.col(c).rlike(r"\S")


def validation_rules(passengers: DataFrame) -> dict[str, F.Column]:
    """Each rule as a boolean column over the stacked passenger rows."""
    age, fare = F.col("Age"), F.col("Fare")
    title = C.raw_title("Name")
    return {
        "age_out_of_range": C.is_known(age) & ((age < 0) | (age > 120)),
        "age_nan": F.isnan(age),
        "fare_nan": F.isnan(fare),
        "fare_negative": C.is_known(fare) & (fare < 0),
        "bad_pclass": ~F.coalesce(F.col("Pclass").isin(1, 2, 3), F.lit(False)),
        "bad_sex": ~F.coalesce(F.col("Sex").isin("male", "female"), F.lit(False)),
        "bad_survived": (F.col(R.PART) == R.TRAIN)
        & ~F.coalesce(F.col(R.LABEL).isin(0, 1), F.lit(False)),
        "bad_embarked": F.col("Embarked").isNotNull()
        & (F.col("Embarked") != "")
        & ~F.col("Embarked").isin("S", "C", "Q"),
        "blank_text": _blank("Name") | _blank("Cabin") | _blank("Embarked") | _blank("Ticket"),
        "name_missing": F.col("Name").isNull(),
        "no_title": F.col("Name").isNotNull() & title.isNull(),
    }


def passenger_violations(passengers: DataFrame) -> DataFrame:
    """One row per (part, id, rule) broken by at least one row, with the count.

    Rules are evaluated per row in one projection and exploded; the count is
    a partial aggregate keyed by (part, id, rule).
    """
    rules = validation_rules(passengers)
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    exploded = passengers.select(R.PART, R.ID, F.explode(broken).alias("rule"))
    return exploded.groupBy(R.PART, R.ID, "rule").agg(F.count(F.lit(1)).alias("rows"))
