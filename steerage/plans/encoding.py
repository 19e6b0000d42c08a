"""Jobs that encode prepared features for the models and split the rows.

Encoders are fitted on labelled ('train') rows of the prepared table and
applied to every prepared row. Splits and mini-batches take the labelled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage import recipe as R
from steerage.operators import codes, encode, split
from steerage.plans.passengers import prepared


def fitted_encoders(features: DataFrame) -> tuple[encode.Standardizer, encode.Vocabulary]:
    train = encode.training_rows(features)
    return encode.Standardizer.fit(train), encode.Vocabulary.fit(train)


def standardize_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, Fare, FamilySize and IsAlone standardised with training statistics."""
    features = prepared(spark, base_dir)
    return encode.standardize(features, encode.Standardizer.fit(encode.training_rows(features)))


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training vocabulary of each categorical feature with codes and cardinality."""
    train = encode.training_rows(prepared(spark, base_dir))
    try:
        return encode.Vocabulary.fit(train).to_frame(spark)
    except encode.VocabularyTooLargeError:
        large = codes.value_codes(train)
        sizes = large.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("cardinality"))
        return large.join(F.broadcast(sizes), "feature").select("feature", "value", F.col("code").cast("int").alias("code"), "cardinality")


def ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical features as training-vocabulary codes, -1 when unseen."""
    features = prepared(spark, base_dir)
    train = encode.training_rows(features)
    try:
        return encode.ordinal_encode(features, encode.Vocabulary.fit(train))
    except encode.VocabularyTooLargeError:
        coded = codes.with_codes(features, codes.value_codes(train))
        return coded.select(R.ID, R.PART, *[F.col(name).cast("int").alias(name) for name in R.CATEGORICAL_FEATURES])


def one_hot_design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The linear model's design vector per prepared row."""
    features = prepared(spark, base_dir)
    scaler, vocab = fitted_encoders(features)
    return encode.design_matrix(features, scaler, vocab)


def mark_categorical_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role, position and cardinality of each of the nine model features."""
    features = prepared(spark, base_dir)
    return encode.feature_roles(encode.Vocabulary.fit(encode.training_rows(features)), spark)


def pack_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network inputs: float numerics, integer category codes and the label."""
    features = prepared(spark, base_dir)
    scaler, vocab = fitted_encoders(features)
    return encode.pack_model_inputs(features, scaler, vocab)


def unseen_category_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category values of rows to predict that training never saw."""
    features = prepared(spark, base_dir)
    return encode.unseen_categories(features, encode.Vocabulary.fit(encode.training_rows(features)))


def stratified_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows split 80/20 with exact per-label holdout quotas (seed 42)."""
    train = encode.training_rows(prepared(spark, base_dir))
    return split.stratified_split(train, fraction=0.2, seed=42).select(R.ID, R.LABEL, "split")


def three_way_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows split 70/15/15 into train, val and test (seed 42)."""
    train = encode.training_rows(prepared(spark, base_dir))
    return split.three_way_split(train, seed=42).select(R.ID, R.LABEL, "split")


def epoch_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffled mini-batches of 32 for 30 epochs over one shard (seed 42)."""
    train = encode.training_rows(prepared(spark, base_dir))
    return split.epoch_batches(train, epochs=30, batch_size=32, shards=1, seed=42)
