"""Jobs over the search records: ``trial_log`` (state changes of trials),
``epoch_log`` (training curves) and ``search_space`` (parameter ranges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steerage.operators import curves, trials
from steerage.session import run_dir
from steerage.sources.params import parameter_documents
from steerage.sources.sinks import write_table
from steerage.sources.tables import read_table


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trial_log")


def merge_trial_states(spark: SparkSession, base_dir: str, current_path: str | None = None) -> DataFrame:
    """Upsert the trial log into a trial-state table (one row per trial) and return it.

    With ``current_path`` an existing state table is merged with the log; a
    finished state is never replaced by a start record, and re-running over
    the same or older rows changes nothing. The result goes to a new folder.
    """
    log = _log(spark, base_dir)
    if current_path:
        states = trials.merge_trial_states(spark.read.parquet(current_path), log)
    else:
        states = trials.trial_states(log)
    out = run_dir(spark, "trial_states")
    write_table(states, out)
    return spark.read.parquet(out)


def trial_state_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trials by state and the best accuracy, per study and family."""
    return trials.state_summary(trials.trial_states(_log(spark, base_dir)))


def optimization_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best accuracy so far by trial number, per study and family."""
    return trials.optimization_history(trials.trial_states(_log(spark, base_dir)))


def resume_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains to run of each study and family after a stop."""
    return trials.resume_plan(trials.trial_states(_log(spark, base_dir)))


def check_trial_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged parameters outside the search space, missing, or inconsistent."""
    return trials.parameter_problems(_log(spark, base_dir), read_table(spark, base_dir, "search_space"))


def save_best_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best completed trial per study and family; also writes each study's
    winning parameters as a tuned-parameter document table."""
    log = _log(spark, base_dir)
    best = trials.best_trials(trials.trial_states(log))
    out = run_dir(spark, "best_params")
    write_table(parameter_documents(best, log), out)
    return best


def tree_early_stopping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where 100 rounds of patience stop each boosted-tree curve."""
    return curves.tree_early_stopping(read_table(spark, base_dir, "epoch_log"), _log(spark, base_dir))


def transformer_early_stopping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where 5 epochs of patience stop each transformer curve, and the reported accuracy."""
    return curves.transformer_early_stopping(read_table(spark, base_dir, "epoch_log"), _log(spark, base_dir))
