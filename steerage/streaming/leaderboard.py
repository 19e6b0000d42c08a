"""Best trial per study and family, kept current while trial records stream in.

The stream keeps each trial's current state, resolved as in the batch job: a
terminal row beats a start row and a later one an earlier one. The leaders are
taken from these states, so a result that a later row replaced can't lead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from steerage.operators.trials import STATE_COLUMNS, best_trials, trial_states
from steerage.streaming.common import batch_writer, latest_rows, run_until_drained

STATE_SCHEMA = StructType(
    [
        StructField("trial_id", LongType()), StructField("study_id", LongType()), StructField("family", StringType()),
        StructField("number", IntegerType()), StructField("state", StringType()), StructField("value", DoubleType()),
        StructField("started_at", TimestampNTZType()), StructField("finished_at", TimestampNTZType()),
        StructField("logged_at", TimestampNTZType()),
    ]
)


def run_stream_leaderboard(log_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the state of every trial seen in ``log_stream`` in the table ``out``."""
    run_until_drained(trial_states(log_stream), checkpoint, batch_writer(out, lambda states: states.select(*STATE_COLUMNS)))


def read_leaderboard(spark, out: str) -> DataFrame:
    return best_trials(latest_rows(spark, out, ["trial_id"], STATE_SCHEMA))
