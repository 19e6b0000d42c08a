"""Reference SQL for the score jobs in ``scoring.py``, over ``model_scores``
and ``labelled_passengers``."""

from steerage.plans.passengers_sql import nan_test

_RESOLVED = f"""
WITH usable AS (
  SELECT * FROM model_scores WHERE logit IS NOT NULL AND NOT ({nan_test('logit')})
),
resolved AS (
  SELECT run_id, model, PassengerId, logit FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, model, PassengerId
                                 ORDER BY scored_at DESC, logit DESC) AS rn
    FROM usable)
  WHERE rn = 1
),
labels AS (
  SELECT run_id, model, PassengerId, logit, CASE WHEN logit > 0 THEN 1 ELSE 0 END AS Survived FROM resolved
),
truth AS (
  SELECT PassengerId, min(Survived) AS truth FROM labelled_passengers
  GROUP BY PassengerId HAVING min(Survived) = max(Survived)
),
aligned AS (
  SELECT k.run_id, k.PassengerId, ft.Survived AS ft_transformer, lg.Survived AS lightgbm,
         lr.Survived AS logistic_regression,
         (ft.Survived IS NOT NULL AND lg.Survived IS NOT NULL AND lr.Survived IS NOT NULL) AS complete
  FROM (SELECT DISTINCT run_id, PassengerId FROM model_scores) k
  LEFT JOIN labels ft ON ft.run_id = k.run_id AND ft.PassengerId = k.PassengerId AND ft.model = 'ft_transformer'
  LEFT JOIN labels lg ON lg.run_id = k.run_id AND lg.PassengerId = k.PassengerId AND lg.model = 'lightgbm'
  LEFT JOIN labels lr ON lr.run_id = k.run_id AND lr.PassengerId = k.PassengerId
                      AND lr.model = 'logistic_regression'
)"""

LOGITS_TO_LABELS_SQL = f"""
SELECT run_id, model, PassengerId,
       CASE WHEN logit IS NULL OR {nan_test('logit')} THEN NULL ELSE 1 / (1 + exp(-logit)) END AS probability,
       CASE WHEN logit IS NULL OR {nan_test('logit')} THEN NULL WHEN logit > 0 THEN 1 ELSE 0 END AS Survived
FROM model_scores
"""

EXPORT_PREDICTIONS_SQL = _RESOLVED + """
SELECT run_id, model, PassengerId, Survived FROM labels
"""

ALIGN_PREDICTIONS_SQL = _RESOLVED + """
SELECT * FROM aligned
"""

MAJORITY_VOTE_SQL = _RESOLVED + """
SELECT run_id, PassengerId,
       CASE WHEN ft_transformer + lightgbm + logistic_regression >= 2 THEN 1 ELSE 0 END AS Survived
FROM aligned WHERE complete
"""

HOLDOUT_ACCURACY_SQL = _RESOLVED + """
SELECT run_id, model, count(*) AS n, count(*) FILTER (WHERE Survived = truth) AS correct,
       count(*) FILTER (WHERE Survived = truth) / count(*) AS accuracy
FROM labels JOIN truth USING (PassengerId)
GROUP BY run_id, model
"""

MEAN_LOG_LOSS_SQL = _RESOLVED + """
SELECT run_id, model, count(*) AS n,
       avg(greatest(logit, 0) - logit * truth + ln(1 + exp(-abs(logit)))) AS log_loss
FROM labels JOIN truth USING (PassengerId)
GROUP BY run_id, model
"""

HOLDOUT_CALIBRATION_SQL = _RESOLVED + """,
ranked AS (
  SELECT run_id, model, logit, truth,
         row_number() OVER (PARTITION BY run_id, model ORDER BY logit, PassengerId) AS place,
         count(*) OVER (PARTITION BY run_id, model) AS n
  FROM labels JOIN truth USING (PassengerId)
)
SELECT run_id, model, CAST(10 * (place - 1) // n + 1 AS INTEGER) AS decile, count(*) AS passengers,
       avg(CASE WHEN logit < -700 THEN 0 ELSE 1 / (1 + exp(-logit)) END) AS mean_probability,
       avg(truth) AS survival_rate
FROM ranked GROUP BY ALL
"""

ENSEMBLE_REPORT_SQL = _RESOLVED + """,
joined AS (
  SELECT a.*, t.truth,
         CASE WHEN ft_transformer + lightgbm + logistic_regression >= 2 THEN 1 ELSE 0 END AS vote
  FROM aligned a JOIN truth t USING (PassengerId)
  WHERE complete
)
SELECT run_id, count(*) AS n,
       avg(CASE WHEN ft_transformer = truth THEN 1.0 ELSE 0.0 END) AS ft_transformer,
       avg(CASE WHEN lightgbm = truth THEN 1.0 ELSE 0.0 END) AS lightgbm,
       avg(CASE WHEN logistic_regression = truth THEN 1.0 ELSE 0.0 END) AS logistic_regression,
       avg(CASE WHEN vote = truth THEN 1.0 ELSE 0.0 END) AS vote,
       greatest(avg(truth), 1 - avg(truth)) AS majority_rate
FROM joined GROUP BY run_id
"""

LATEST_SCORES_SQL = f"""
SELECT model, PassengerId, run_id, logit, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model, PassengerId
                               ORDER BY scored_at DESC, run_id DESC, logit DESC) AS rn
  FROM model_scores WHERE logit IS NOT NULL AND NOT ({nan_test('logit')}))
WHERE rn = 1
"""

MAJORITY_CLASS_RATE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE Survived = 1) AS survived,
       CASE WHEN 2 * count(*) FILTER (WHERE Survived = 1) > count(*) THEN 1 ELSE 0 END AS majority_label,
       CASE WHEN 2 * count(*) FILTER (WHERE Survived = 1) > count(*)
            THEN count(*) FILTER (WHERE Survived = 1) / count(*)
            ELSE 1 - count(*) FILTER (WHERE Survived = 1) / count(*) END AS majority_rate
FROM labelled_passengers
"""
