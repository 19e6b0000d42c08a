"""Jobs over stored model scores (``model_scores``) and true labels
(``labelled_passengers``): labels, prediction files, votes and accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steerage import recipe as R
from steerage.operators import scores as S
from steerage.session import run_dir
from steerage.sources.sinks import read_predictions, write_predictions, write_table
from steerage.sources.tables import read_table


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_scores")


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, R.LABELLED)


def logits_to_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability and label for every stored score row."""
    return S.logits_to_labels(_scores(spark, base_dir))


def export_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one prediction CSV folder per run and model; return what was written."""
    out = run_dir(spark, "export_predictions")
    write_predictions(S.predictions(_scores(spark, base_dir)), out, by=["run_id", "model"])
    return read_predictions(spark, out, by=["run_id", "model"])


def align_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three models' labels side by side per run and passenger."""
    return S.align_predictions(_scores(spark, base_dir))


def majority_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the vote of each run as its prediction files, and the passengers
    left out for missing labels; return the written vote."""
    aligned = S.align_predictions(_scores(spark, base_dir))
    out = run_dir(spark, "majority_vote")
    write_predictions(S.majority_vote(aligned), f"{out}/votes", by=["run_id"])
    write_table(S.left_out_of_vote(aligned), f"{out}/left_out")
    return read_predictions(spark, f"{out}/votes", by=["run_id"])


def holdout_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per run and model against the true labels."""
    return S.holdout_accuracy(_scores(spark, base_dir), _labelled(spark, base_dir))


def mean_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean binary cross-entropy per run and model."""
    return S.mean_log_loss(_scores(spark, base_dir), _labelled(spark, base_dir))


def holdout_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted probability against observed survival per run, model and decile."""
    return S.holdout_calibration(_scores(spark, base_dir), _labelled(spark, base_dir))


def ensemble_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models, vote and majority-class rate compared per run."""
    return S.ensemble_report(_scores(spark, base_dir), _labelled(spark, base_dir))


def latest_scores(spark: SparkSession, base_dir: str, current_path: str | None = None) -> DataFrame:
    """Upsert the stored scores into the current-score table and return it.

    With ``current_path`` the existing table is merged with the scores (an
    older arrival never replaces a newer score); the merged table is written
    to a new folder, never over the one being read.
    """
    scores = _scores(spark, base_dir)
    current = spark.read.parquet(current_path) if current_path else None
    merged = S.latest_scores(scores) if current is None else S.merge_latest(current, scores)
    out = run_dir(spark, "latest_scores")
    write_table(merged, out)
    return spark.read.parquet(out)


def majority_class_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of labelled rows in the more common class."""
    return S.majority_class_rate(_labelled(spark, base_dir))
