import datetime

import pytest

from steerage.operators import scores as S
from steerage.plans import scoring as J
from steerage.plans import scoring_sql as Q

from .oracle import assert_same_rows, normalized

CASES = [
    (J.logits_to_labels, Q.LOGITS_TO_LABELS_SQL),
    (J.export_predictions, Q.EXPORT_PREDICTIONS_SQL),
    (J.align_predictions, Q.ALIGN_PREDICTIONS_SQL),
    (J.majority_vote, Q.MAJORITY_VOTE_SQL),
    (J.holdout_accuracy, Q.HOLDOUT_ACCURACY_SQL),
    (J.mean_log_loss, Q.MEAN_LOG_LOSS_SQL),
    (J.holdout_calibration, Q.HOLDOUT_CALIBRATION_SQL),
    (J.ensemble_report, Q.ENSEMBLE_REPORT_SQL),
    (J.latest_scores, Q.LATEST_SCORES_SQL),
    (J.majority_class_rate, Q.MAJORITY_CLASS_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def _scores(spark, rows):
    return spark.createDataFrame(
        rows, "run_id long, model string, PassengerId long, logit double, scored_at timestamp_ntz"
    )


def test_labels_and_losses_at_the_edges(spark):
    t = datetime.datetime(2026, 1, 1)
    df = _scores(spark, [(1, "m", i, z, t) for i, z in enumerate([-2.0, 0.0, 2.0, 1000.0, -1000.0])])
    got = [(r["probability"], r["Survived"]) for r in S.logits_to_labels(df).orderBy("PassengerId").collect()]
    assert [g[1] for g in got] == [0, 0, 1, 1, 0]
    assert got[3][0] == pytest.approx(1.0) and got[4][0] == pytest.approx(0.0)
    from pyspark.sql import functions as F
    from steerage.functions.columns import log_loss_from_logit

    row = spark.range(1).select(
        log_loss_from_logit(F.lit(0.0), F.lit(1)).alias("a"),
        log_loss_from_logit(F.lit(1000.0), F.lit(0)).alias("b"),
    ).first()
    assert row["a"] == pytest.approx(0.693147, abs=1e-6) and row["b"] == pytest.approx(1000.0)


def test_vote_and_repeats(spark):
    t0, t1 = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 1, 2)
    rows = [
        (1, "ft_transformer", 7, 1.0, t0), (1, "lightgbm", 7, 1.0, t0), (1, "logistic_regression", 7, -1.0, t0),
        # a later repeat with another logit wins; an earlier one does not
        (1, "logistic_regression", 7, 3.0, t1), (1, "lightgbm", 7, -3.0, datetime.datetime(2025, 1, 1)),
        (1, "ft_transformer", 8, -1.0, t0), (1, "lightgbm", 8, 1.0, t0),
        (1, "logistic_regression", 8, float("nan"), t0),
    ]
    aligned = S.align_predictions(_scores(spark, rows))
    got = {r["PassengerId"]: r for r in aligned.collect()}
    assert (got[7]["logistic_regression"], got[7]["complete"]) == (1, True)
    assert (got[8]["logistic_regression"], got[8]["complete"]) == (None, False)
    votes = S.majority_vote(aligned).collect()
    assert [(r["PassengerId"], r["Survived"]) for r in votes] == [(7, 1)]


def test_latest_scores_merge_is_order_free(spark, tiny_dir):
    from steerage.sources.tables import read_table

    scores = read_table(spark, tiny_dir, "model_scores")
    whole = normalized([tuple(r) for r in S.latest_scores(scores).collect()])
    late, early = scores.where("scored_at >= '2026-03-01'"), scores.where("scored_at < '2026-03-01'")
    stepwise = S.merge_latest(S.latest_scores(late), early)
    again = S.merge_latest(stepwise, early)
    assert normalized([tuple(r) for r in again.collect()]) == whole
