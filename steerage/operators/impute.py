"""Feature derivation and imputation for passenger rows.

``prepare_features`` turns raw rows of both parts into nine complete model
features. Statistics (port mode, age medians per class and title, fare
medians per class) are fitted with distributed aggregates; the small fitted
tables are then applied with checked broadcast joins, so the row data is
scanned, never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerage import recipe as R
from steerage.functions import columns as C
from steerage.operators.stats import (
    MAX_BROADCAST_ROWS, collect_bounded, exact_group_median, exact_median, lookup_join, most_frequent,
)


def with_title(df: DataFrame, name: str = "Name") -> DataFrame:
    return df.withColumn("raw_title", C.raw_title(name)).withColumn("Title", C.title_bucket("raw_title"))


def derive_features(passengers: DataFrame) -> DataFrame:
    """Add Title, FamilySize, IsAlone and Deck; turn NaN ages and fares into nulls."""
    return (
        with_title(passengers)
        .withColumn("FamilySize", C.family_size("SibSp", "Parch"))
        .withColumn("IsAlone", C.is_alone("FamilySize"))
        .withColumn("Deck", C.deck("Cabin"))
        .withColumn("Age", C.nan_to_null("Age"))
        .withColumn("Fare", C.nan_to_null("Fare"))
        .withColumn("Embarked", F.when(~C.is_missing_text("Embarked"), F.col("Embarked")))
    )


def fill_embarked_mode(passengers: DataFrame) -> DataFrame:
    """Fill a missing port (null or '') with the most frequent port of all rows."""
    present = passengers.where(~C.is_missing_text("Embarked"))
    mode = most_frequent(present, "Embarked")
    missing = C.is_missing_text("Embarked")
    return passengers.select(
        R.ID,
        R.PART,
        F.when(missing, F.lit(mode)).otherwise(F.col("Embarked")).alias("Embarked"),
        missing.alias("filled"),
    )


def age_group_medians(derived: DataFrame, keys: tuple[str, ...] = ("Pclass", "Title")) -> DataFrame:
    """Exact median age per group with the global median as fallback.

    One row per group occurring in ``derived``: its row count, known-age
    count, its own median (null when it has no known age) and the median
    used for imputation.
    """
    keys = list(keys)
    groups = derived.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    medians = exact_group_median(derived, keys, "Age", median_col="group_median")
    global_median = exact_median(derived, "Age")
    joined = lookup_join(groups, medians, keys, "left")
    return joined.select(
        *keys,
        "n_rows",
        F.coalesce(F.col("n_known"), F.lit(0)).cast("bigint").alias("n_known"),
        "group_median",
        F.coalesce(F.col("group_median"), F.lit(global_median).cast("double")).alias("median_age"),
        F.col("group_median").isNull().alias("from_global"),
    )


#: Columns of the prepared table behind ids and label.
FEATURE_ORDER = ("Age", "Fare", "FamilySize", "IsAlone", "Pclass", "Sex", "Embarked", "Title", "Deck")


@dataclass(frozen=True)
class ImputationModel:
    """Fitted statistics: the port mode, age medians and fare medians."""

    embarked_mode: str | None
    global_age_median: float | None
    age_medians: DataFrame  # Pclass, Title, group_median; groups with a known age
    fare_medians: DataFrame  # Pclass, fare_median; classes with a known fare


def fit_imputation(derived: DataFrame, fit_rows: Column | None = None) -> ImputationModel:
    """Fit the imputation statistics on ``derived`` rows matching ``fit_rows``.

    ``derived`` comes from ``derive_features``. With ``fit_rows=None`` all rows
    are used (the statistics then see rows to predict as well). All four
    statistics come from one pass: every row is exploded into tagged
    (statistic, key, value) rows, counted per distinct value with a partial
    aggregate, and the medians and the mode are read off the counts.
    """
    rows = derived if fit_rows is None else derived.where(fit_rows)
    no_int, no_str = F.lit(None).cast("int"), F.lit(None).cast("string")

    def stat(name: str, k1: Column, k2: Column, v: Column) -> Column:
        return F.struct(
            F.lit(name).alias("stat"), k1.cast("int").alias("k1"), k2.cast("string").alias("k2"),
            v.cast("double").alias("v"),
        )

    tagged = rows.select(
        F.explode(
            F.array(
                stat("age", F.col("Pclass"), F.col("Title"), F.col("Age")),
                stat("age_all", no_int, no_str, F.col("Age")),
                stat("fare", F.col("Pclass"), no_str, F.col("Fare")),
                stat("port", no_int, F.col("Embarked"), F.lit(0.0)),
            )
        ).alias("s")
    ).select("s.*")
    tagged = tagged.where((F.col("stat") != "port") | F.col("k2").isNotNull())
    found = collect_bounded(exact_group_median(tagged, ["stat", "k1", "k2"], "v"), MAX_BROADCAST_ROWS)
    if found is None:
        raise ValueError("too many (class, title) groups to fit imputation statistics")
    spark = derived.sparkSession
    ports = sorted((r for r in found if r["stat"] == "port"), key=lambda r: (-r["n_known"], r["k2"]))
    overall = [r["median"] for r in found if r["stat"] == "age_all"]
    age_rows = [(r["k1"], r["k2"], r["median"]) for r in found if r["stat"] == "age"]
    fare_rows = [(r["k1"], r["median"]) for r in found if r["stat"] == "fare"]
    return ImputationModel(
        embarked_mode=ports[0]["k2"] if ports else None,
        global_age_median=overall[0] if overall else None,
        age_medians=spark.createDataFrame(age_rows, "Pclass int, Title string, group_median double"),
        fare_medians=spark.createDataFrame(fare_rows, "Pclass int, fare_median double"),
    )


def apply_imputation(derived: DataFrame, model: ImputationModel) -> DataFrame:
    """Fill missing port, age and fare; known values stay as they are."""
    with_age = lookup_join(derived, model.age_medians, ["Pclass", "Title"], "left")
    with_fare = lookup_join(with_age, model.fare_medians, ["Pclass"], "left")
    return with_fare.select(
        *[c for c in derived.columns if c not in ("Age", "Fare", "Embarked")],
        F.coalesce(F.col("Age"), F.col("group_median"), F.lit(model.global_age_median).cast("double")).alias("Age"),
        F.coalesce(F.col("Fare"), F.col("fare_median")).alias("Fare"),
        F.coalesce(F.col("Embarked"), F.lit(model.embarked_mode).cast("string")).alias("Embarked"),
        F.col("Age").isNull().alias("age_imputed"),
        F.col("Fare").isNull().alias("fare_imputed"),
    )


def prepare_features(passengers: DataFrame, fit_part: str | None = None) -> DataFrame:
    """Nine model features per passenger row, before the null gate.

    ``passengers`` is the union of both parts (``union_passengers``). With
    ``fit_part=None`` the statistics use every row; with ``fit_part='train'``
    they use labelled rows only and are applied to both parts.
    """
    derived = derive_features(passengers)
    fit_rows = None if fit_part is None else F.col(R.PART) == F.lit(fit_part)
    return complete_features(derived, fit_imputation(derived, fit_rows))


def complete_features(derived: DataFrame, model: ImputationModel, keep: tuple[str, ...] = (R.ID, R.PART)) -> DataFrame:
    """The nine model features of derived rows, filled with fitted statistics."""
    filled = apply_imputation(derived, model)
    return filled.select(*keep, F.col(R.LABEL).cast("int").alias(R.LABEL), *FEATURE_ORDER)
