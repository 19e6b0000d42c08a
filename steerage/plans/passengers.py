"""Jobs over the two passenger tables: loading checks, derived columns,
imputation and the prepared feature table.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds
``labelled_passengers.parquet`` and ``unlabelled_passengers.parquet``, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage import recipe as R
from steerage.functions import columns as C
from steerage.operators import audit, drift, impute, stats
from steerage.session import run_dir
from steerage.sources.sinks import write_table
from steerage.sources.tables import read_passengers, read_table


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        R.TRAIN: read_table(spark, base_dir, R.LABELLED),
        R.PREDICT: read_table(spark, base_dir, R.UNLABELLED),
    }


def union_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both tables stacked by column name with a part tag; repeats kept."""
    return read_passengers(spark, base_dir)


def passenger_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct ids and column count of each part."""
    return audit.passenger_shape(_tables(spark, base_dir))


def passenger_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five rows with the smallest ids of each part."""
    return audit.passenger_preview(_tables(spark, base_dir))


def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per raw column and part."""
    return audit.null_audit(_tables(spark, base_dir))


def extract_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """The honorific of each name and its title bucket."""
    titled = impute.with_title(read_passengers(spark, base_dir))
    return titled.select(R.ID, R.PART, "Name", "raw_title", "Title")


def family_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family size aboard and the travelling-alone flag."""
    p = read_passengers(spark, base_dir)
    size = C.family_size("SibSp", "Parch")
    return p.select(R.ID, R.PART, "SibSp", "Parch", size.alias("FamilySize"), C.is_alone(size).alias("IsAlone"))


def cabin_deck(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deck letter from the cabin, U when there is no cabin."""
    p = read_passengers(spark, base_dir)
    return p.select(R.ID, R.PART, "Cabin", C.deck("Cabin").alias("Deck"))


def fill_embarked_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing ports filled with the most common port of both tables."""
    return impute.fill_embarked_mode(read_passengers(spark, base_dir))


def age_group_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median age per (class, title), global median as fallback."""
    derived = impute.derive_features(read_passengers(spark, base_dir))
    return impute.age_group_medians(derived)


def approx_group_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median age per (class, title) with a 0.1% rank error."""
    derived = impute.with_title(read_passengers(spark, base_dir))
    return stats.approx_group_median(derived, ["Pclass", "Title"], "Age").select(
        "Pclass", "Title", F.col("n_known").cast("bigint"), "approx_median"
    )


def approx_fare_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median fare per class with a 0.1% rank error."""
    p = read_passengers(spark, base_dir)
    return stats.approx_group_median(p, ["Pclass"], "Fare").select(
        "Pclass", F.col("n_known").cast("bigint"), "approx_median"
    )


def impute_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing ages filled from the (class, title) medians."""
    derived = impute.derive_features(read_passengers(spark, base_dir))
    medians = impute.age_group_medians(derived).select("Pclass", "Title", "median_age")
    filled = stats.lookup_join(derived, medians, ["Pclass", "Title"], "left")
    return filled.select(
        R.ID,
        R.PART,
        "Pclass",
        "Title",
        F.coalesce(F.col("Age"), F.col("median_age")).alias("Age"),
        F.col("Age").isNull().alias("imputed"),
    )


def impute_fare_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing fares filled with the exact median fare of the class."""
    p = read_passengers(spark, base_dir).withColumn("Fare", C.nan_to_null("Fare"))
    medians = stats.exact_group_median(p, ["Pclass"], "Fare", median_col="fare_median").drop("n_known")
    filled = stats.lookup_join(p, medians, ["Pclass"], "left")
    return filled.select(
        R.ID,
        R.PART,
        "Pclass",
        F.coalesce(F.col("Fare"), F.col("fare_median")).alias("Fare"),
        F.col("Fare").isNull().alias("imputed"),
    )


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    out = run_dir(spark, job)
    write_table(df, out)
    return spark.read.parquet(out)


def prepared(spark: SparkSession, base_dir: str, fit_part: str | None = None, job: str = "prepared") -> DataFrame:
    """Nine features per row, computed once and written. The null gate then reads
    the written table and fails the job if any feature is still missing."""
    written = _written(spark, impute.prepare_features(read_passengers(spark, base_dir), fit_part), job)
    audit.null_gate(written)
    return written


def prepare_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the prepared table (nine complete features, statistics fitted on
    both parts), check it with the null gate, and return it."""
    return prepared(spark, base_dir)


def prepare_features_train_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the prepared table with statistics fitted on labelled rows only."""
    return prepared(spark, base_dir, R.TRAIN, "prepared_train_only")


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between the training rows' and the predict rows' distribution of each feature."""
    return drift.feature_drift(prepare_features(spark, base_dir))


def null_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing counts per prepared feature; raises if any is above zero."""
    features = impute.prepare_features(read_passengers(spark, base_dir))
    return audit.null_gate(features)


def title_survival_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled passengers, survivors and median imputed age per title."""
    train = prepared(spark, base_dir).where(F.col(R.PART) == R.TRAIN)
    counts = train.groupBy("Title").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col(R.LABEL) == 1).alias("survived"),
    )
    medians = stats.exact_group_median(train, ["Title"], "Age", median_col="median_age").drop("n_known")
    return counts.join(medians, "Title", "left")


def dedupe_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct versions per (part, id), conflicts, ids in both parts.

    Also writes the deduplicated passenger table (ids with one version, folder
    ``conflict=false``) and quarantines every row of ids with conflicting
    versions (``conflict=true``), in one pass that the report then reads.
    """
    out = run_dir(spark, "dedupe")
    write_table(audit.marked_duplicates(_tables(spark, base_dir)), out, ["conflict"])
    return audit.dedupe_report(spark.read.parquet(out))


def passenger_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return (part, id, rule) for every broken value rule, with the row count."""
    return _written(spark, audit.passenger_violations(read_passengers(spark, base_dir)), "violations")


def train_predict_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger ids present in both the labelled and the unlabelled table."""
    t = _tables(spark, base_dir)
    return audit.train_predict_overlap(t[R.TRAIN], t[R.PREDICT])
