"""Scaling and categorical encoding fitted on training rows.

Fitting is a distributed aggregate whose small result (means, deviations,
vocabularies) comes back to the driver; applying a fitted encoder is a pure
projection of literal expressions, so it fuses into the scan's code-generated
stage and needs no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from steerage import recipe as R
from steerage.operators.stats import MAX_BROADCAST_ROWS, collect_bounded


class VocabularyTooLargeError(ValueError):
    """Raised when a categorical feature has more values than an encoder allows."""


@dataclass(frozen=True)
class Standardizer:
    """(x - mean) / population deviation; a zero deviation divides by 1."""

    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = R.NUMERIC_FEATURES) -> "Standardizer":
        aggs = []
        for c in columns:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        means = {c: row[f"m_{c}"] for c in columns}
        scales = {c: (row[f"s_{c}"] if row[f"s_{c}"] else 1.0) for c in columns}
        return cls(means, scales)

    def column(self, c: str) -> Column:
        mean = self.means[c] if self.means[c] is not None else 0.0
        return (F.col(c).cast("double") - F.lit(mean)) / F.lit(self.scales[c])

    def columns(self) -> list[Column]:
        return [self.column(c).alias(c) for c in self.means]


@dataclass(frozen=True)
class Vocabulary:
    """Sorted distinct training values of each categorical feature.

    ``values[f]`` lists the values of feature ``f`` in code order (numbers
    numerically, text by code point); ``counts[f]`` gives their training row
    counts, used to find the most frequent value.
    """

    values: dict[str, list] = field(default_factory=dict)
    counts: dict[str, list[int]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str] = R.CATEGORICAL_FEATURES, max_size: int = MAX_BROADCAST_ROWS
    ) -> "Vocabulary":
        """Count each (feature, value) pair in one partial aggregate and bring
        the distinct pairs to the driver, refusing more than ``max_size``."""
        pairs = F.array(
            *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns]
        )
        counted = (
            df.select(F.explode(pairs).alias("p"))
            .select("p.feature", "p.value")
            .where(F.col("value").isNotNull())
            .groupBy("feature", "value")
            .count()
        )
        rows = collect_bounded(counted, max_size)
        if rows is None:
            raise VocabularyTooLargeError(f"more than {max_size} category values in {list(columns)}")
        types = {c: df.schema[c].dataType for c in columns}
        values: dict[str, list] = {}
        counts: dict[str, list[int]] = {}
        for c in columns:
            numeric = isinstance(types[c], (IntegerType, LongType))
            entries = [(int(r["value"]) if numeric else r["value"], r["count"]) for r in rows if r["feature"] == c]
            entries.sort(key=lambda e: e[0])
            values[c] = [e[0] for e in entries]
            counts[c] = [e[1] for e in entries]
        return cls(values, counts)

    def cardinality(self, feature: str) -> int:
        return len(self.values[feature])

    def mode_code(self, feature: str) -> int:
        """Code of the most frequent training value; ties go to the lower code."""
        counts = self.counts[feature]
        if not counts:
            return -1
        best = max(counts)
        return counts.index(best)

    def code(self, feature: str, unseen: int | None = -1) -> Column:
        """The value's code, or ``unseen`` for values not in the vocabulary."""
        values = self.values[feature]
        if not values:
            return F.lit(unseen).cast("int")
        mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
        return F.coalesce(F.try_element_at(mapping, F.col(feature)), F.lit(unseen)).cast("int")

    def one_hot(self, feature: str) -> list[Column]:
        """One 0/1 slot per training value in code order; unseen gives all zeros."""
        c = F.col(feature)
        return [F.when(c == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in self.values[feature]]

    def slot_names(self) -> list[str]:
        return [f"{f}={v}" for f in self.values for v in self.values[f]]

    def to_frame(self, spark) -> DataFrame:
        schema = StructType(
            [
                StructField("feature", StringType()),
                StructField("value", StringType()),
                StructField("code", IntegerType()),
                StructField("cardinality", IntegerType()),
            ]
        )
        rows = [
            (f, str(v), i, len(vals)) for f, vals in self.values.items() for i, v in enumerate(vals)
        ]
        return spark.createDataFrame(rows, schema)


def training_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col(R.PART) == R.TRAIN)


def standardize(prepared: DataFrame, scaler: Standardizer) -> DataFrame:
    return prepared.select(R.ID, R.PART, *scaler.columns())


def ordinal_encode(prepared: DataFrame, vocab: Vocabulary) -> DataFrame:
    return prepared.select(R.ID, R.PART, *[vocab.code(f).alias(f) for f in vocab.values])


def design_slots(scaler: Standardizer, vocab: Vocabulary) -> list[Column]:
    """The design vector's slots as columns: standardised numerics, then one-hot blocks."""
    slots = [scaler.column(c) for c in scaler.means]
    for f in vocab.values:
        slots += vocab.one_hot(f)
    return slots


def design_matrix(prepared: DataFrame, scaler: Standardizer, vocab: Vocabulary, keep=(R.ID, R.PART)) -> DataFrame:
    """Standardised numerics then one-hot blocks, as ``features array<double>``."""
    return prepared.select(*keep, F.array(*design_slots(scaler, vocab)).alias("features"))


def design_terms(scaler: Standardizer, vocab: Vocabulary) -> list[str]:
    return list(scaler.means) + vocab.slot_names()


def network_inputs(scaler: Standardizer, vocab: Vocabulary) -> tuple[Column, Column]:
    """(x_num float array, x_cat code array; unseen values take the mode's code)."""
    x_num = F.array(*[scaler.column(c).cast("float") for c in scaler.means])
    x_cat = F.array(*[vocab.code(f, unseen=vocab.mode_code(f)).cast("bigint") for f in vocab.values])
    return x_num, x_cat


def pack_model_inputs(prepared: DataFrame, scaler: Standardizer, vocab: Vocabulary, keep=(R.ID, R.PART)) -> DataFrame:
    """Network inputs: float numerics, integer codes (unseen -> mode code), label."""
    x_num, x_cat = network_inputs(scaler, vocab)
    return prepared.select(
        *keep,
        x_num.alias("x_num"),
        x_cat.alias("x_cat"),
        F.col(R.LABEL).cast("float").alias("y"),
    )


def feature_roles(vocab: Vocabulary, spark) -> DataFrame:
    """Each model feature's position, role and (for categoricals) cardinality."""
    rows = [(f, i, "numeric", None) for i, f in enumerate(R.NUMERIC_FEATURES)]
    rows += [
        (f, len(R.NUMERIC_FEATURES) + i, "categorical", vocab.cardinality(f))
        for i, f in enumerate(R.CATEGORICAL_FEATURES)
    ]
    schema = StructType(
        [
            StructField("feature", StringType()),
            StructField("position", IntegerType()),
            StructField("role", StringType()),
            StructField("cardinality", IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def unseen_categories(prepared: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Category values in predict rows that training never saw, with row counts."""
    predict = prepared.where(F.col(R.PART) == R.PREDICT)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in vocab.values]
    )
    counted = (
        predict.select(F.explode(pairs).alias("p"))
        .select("p.feature", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("predict_rows"))
    )
    known = vocab.to_frame(prepared.sparkSession).select("feature", "value")
    return counted.join(F.broadcast(known), ["feature", "value"], "left_anti")


__all__ = [
    "Standardizer", "Vocabulary", "VocabularyTooLargeError", "standardize", "ordinal_encode",
    "design_matrix", "design_slots", "design_terms", "network_inputs", "pack_model_inputs", "feature_roles", "unseen_categories",
    "training_rows",
]
