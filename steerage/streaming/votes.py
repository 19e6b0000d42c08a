"""Majority vote over model scores as they stream in.

A streaming aggregation keyed by (run, passenger) keeps, per model, the
latest usable score as a ``max`` over (scored_at, logit): repeats change
nothing and arrival order does not matter. Each micro-batch emits the keys
it changed; a passenger's vote is written once all three models have scored
it, and rewritten if a later score changes a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from steerage import recipe as R
from steerage.functions import columns as C
from steerage.operators.scores import vote_column
from steerage.streaming.common import batch_writer, latest_rows, run_until_drained

VOTE_SCHEMA = StructType(
    [StructField("run_id", LongType()), StructField(R.ID, LongType()), StructField(R.LABEL, IntegerType())]
)


def score_state(scores: DataFrame, models=R.FAMILIES) -> DataFrame:
    """Per (run, passenger), each model's latest usable (scored_at, logit)."""
    usable = C.is_known("logit")
    return scores.groupBy("run_id", R.ID).agg(
        *[F.max(F.when((F.col("model") == m) & usable, F.struct("scored_at", "logit"))).alias(m) for m in models]
    )


def votes_of(state: DataFrame, models=R.FAMILIES) -> DataFrame:
    labels = state.select("run_id", R.ID, *[C.label_from_logit(F.col(f"{m}.logit")).alias(m) for m in models])
    complete = F.lit(True)
    for m in models:
        complete = complete & F.col(m).isNotNull()
    return labels.where(complete).select("run_id", R.ID, vote_column(models).alias(R.LABEL))


def run_stream_vote(scores_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Drain ``scores_stream`` into vote rows under ``out``."""
    run_until_drained(score_state(scores_stream), checkpoint, batch_writer(out, votes_of))


def read_votes(spark, out: str) -> DataFrame:
    return latest_rows(spark, out, ["run_id", R.ID], VOTE_SCHEMA)
