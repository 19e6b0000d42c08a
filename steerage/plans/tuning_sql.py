"""Reference SQL for the search-record jobs in ``tuning.py``."""

from steerage.plans.passengers_sql import nan_test

_STATES = """
WITH states AS (
  SELECT trial_id, study_id, family, number, state, value, started_at, finished_at, logged_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trial_id
      ORDER BY state IN ('COMPLETE', 'FAIL', 'PRUNED') DESC, logged_at DESC, study_id DESC, family DESC,
               number DESC, state DESC) AS rn
    FROM trial_log)
  WHERE rn = 1
)"""

_KNOWN_COMPLETE = f"(state = 'COMPLETE' AND value IS NOT NULL AND NOT ({nan_test('value')}))"

MERGE_TRIAL_STATES_SQL = _STATES + """
SELECT * FROM states
"""

TRIAL_STATE_SUMMARY_SQL = _STATES + f"""
SELECT study_id, family, count(*) AS trials,
       count(*) FILTER (WHERE state = 'COMPLETE') AS complete,
       count(*) FILTER (WHERE state = 'FAIL') AS failed,
       count(*) FILTER (WHERE state = 'PRUNED') AS pruned,
       count(*) FILTER (WHERE state NOT IN ('COMPLETE', 'FAIL', 'PRUNED')) AS unfinished,
       max(CASE WHEN {_KNOWN_COMPLETE} THEN value END) AS best_value
FROM states GROUP BY study_id, family
"""

OPTIMIZATION_HISTORY_SQL = _STATES + f"""
SELECT study_id, family, number, state, value,
       max(CASE WHEN {_KNOWN_COMPLETE} THEN value END) OVER (
         PARTITION BY study_id, family ORDER BY number
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM states WHERE state IN ('COMPLETE', 'FAIL', 'PRUNED')
"""

RESUME_STUDY_SQL = _STATES + """,
fams(family) AS (VALUES ('ft_transformer'), ('lightgbm'), ('logistic_regression')),
per AS (
  SELECT study_id, family,
         count(*) FILTER (WHERE state IN ('COMPLETE', 'FAIL', 'PRUNED')) AS finished,
         count(*) FILTER (WHERE state NOT IN ('COMPLETE', 'FAIL', 'PRUNED')) AS abandoned
  FROM states GROUP BY study_id, family
),
grid AS (
  SELECT s.study_id, f.family, COALESCE(p.finished, 0) AS finished, COALESCE(p.abandoned, 0) AS abandoned
  FROM (SELECT DISTINCT study_id FROM states) s CROSS JOIN fams f
  LEFT JOIN per p ON p.study_id = s.study_id AND p.family = f.family
)
SELECT study_id, family, finished, abandoned, greatest(30 - finished, 0) AS remaining,
       (SELECT CAST(min(n.range) AS INTEGER) FROM range(0, 30) n
        WHERE n.range NOT IN (SELECT t.number FROM states t
                              WHERE t.study_id = grid.study_id AND t.family = grid.family
                                AND t.state IN ('COMPLETE', 'FAIL', 'PRUNED'))) AS next_number
FROM grid WHERE greatest(30 - finished, 0) > 0
"""


def _param(name: str, kind: str) -> str:
    if kind == "string":
        return (
            f"SELECT trial_id, family, '{name}' AS param, CAST(NULL AS DOUBLE) AS value, "
            f"params.{name} AS text FROM trials"
        )
    return (
        f"SELECT trial_id, family, '{name}' AS param, CAST(params.{name} AS DOUBLE) AS value, "
        f"CAST(params.{name} AS VARCHAR) AS text FROM trials"
    )


_PARAMS = [
    ("embed_dim", "int"), ("num_heads", "int"), ("ff_dim_factor", "int"), ("num_layers", "int"),
    ("lr", "double"), ("weight_decay", "double"), ("dropout", "double"), ("n_estimators", "int"),
    ("learning_rate", "double"), ("num_leaves", "int"), ("max_depth", "int"), ("reg_alpha", "double"),
    ("reg_lambda", "double"), ("colsample_bytree", "double"), ("subsample", "double"),
    ("min_child_samples", "int"), ("C", "double"), ("solver", "string"),
]

CHECK_TRIAL_PARAMS_SQL = (
    "WITH trials AS (SELECT DISTINCT trial_id, family, params FROM trial_log),\nflat AS (\n"
    + "\nUNION ALL\n".join(_param(n, k) for n, k in _PARAMS)
    + """
),
space AS (SELECT DISTINCT family, param, kind, low, high, choices FROM search_space),
checked AS (SELECT f.*, s.kind, s.low, s.high, s.choices FROM flat f JOIN space s USING (family, param)),
problems AS (
  SELECT trial_id, family, param, 'missing' AS problem FROM checked WHERE value IS NULL AND text IS NULL
  UNION ALL
  SELECT trial_id, family, param, 'out_of_range' FROM checked
  WHERE kind IN ('int', 'float') AND value IS NOT NULL AND (value < low OR value > high)
  UNION ALL
  SELECT trial_id, family, param, 'not_a_choice' FROM checked
  WHERE kind = 'categorical' AND text IS NOT NULL AND NOT list_contains(choices, text)
  UNION ALL
  SELECT trial_id, family, 'num_heads', 'heads_do_not_divide_width' FROM trials
  WHERE family = 'ft_transformer' AND params.embed_dim IS NOT NULL AND params.num_heads IS NOT NULL
    AND (params.num_heads = 0 OR params.embed_dim % params.num_heads <> 0)
)
SELECT DISTINCT trial_id, family, param, problem FROM problems
"""
)


def _early_stopping(family: str, patience: int) -> str:
    return f"""
WITH fam AS (SELECT DISTINCT trial_id FROM trial_log WHERE family = '{family}'),
val AS (SELECT * FROM epoch_log WHERE split = 'val' AND trial_id IN (SELECT trial_id FROM fam)),
curve AS (
  SELECT trial_id, step, loss, accuracy FROM (
    SELECT *, row_number() OVER (PARTITION BY trial_id, step
                                 ORDER BY logged_at, loss NULLS FIRST, accuracy NULLS FIRST) AS rn
    FROM val)
  WHERE rn = 1
),
k AS (SELECT *, CASE WHEN loss IS NULL OR {nan_test('loss')} THEN NULL ELSE loss END AS kl FROM curve),
m AS (
  SELECT *, min(kl) OVER (PARTITION BY trial_id ORDER BY step
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
  FROM k
),
i AS (SELECT *, COALESCE(kl IS NOT NULL AND (prev_best IS NULL OR kl < prev_best), FALSE) AS improves FROM m),
l AS (
  SELECT *, max(CASE WHEN improves THEN step END) OVER (PARTITION BY trial_id ORDER BY step
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_imp
  FROM i
),
s AS (
  SELECT *, COALESCE(
           min(CASE WHEN NOT improves AND last_imp IS NOT NULL AND step - last_imp >= {patience} THEN step END)
             OVER (PARTITION BY trial_id),
           max(step) OVER (PARTITION BY trial_id)) AS stop
  FROM l
),
best AS (
  SELECT trial_id, max(CASE WHEN improves AND step <= stop THEN step END) AS best_step,
         max(stop) AS stopped_step, count(*) AS steps_logged,
         max(CASE WHEN step = stop THEN accuracy END) AS reported_accuracy
  FROM s GROUP BY trial_id
)
SELECT b.trial_id, b.best_step, c.loss AS best_loss, CAST(b.stopped_step AS INTEGER) AS stopped_step,
       b.reported_accuracy, b.steps_logged
FROM best b LEFT JOIN curve c ON c.trial_id = b.trial_id AND c.step = b.best_step
"""


TREE_EARLY_STOPPING_SQL = (
    "SELECT trial_id, best_step, best_loss, stopped_step, steps_logged FROM ("
    + _early_stopping("lightgbm", 100)
    + ")"
)

TRANSFORMER_EARLY_STOPPING_SQL = (
    "SELECT trial_id, best_step, best_loss, stopped_step, reported_accuracy FROM ("
    + _early_stopping("ft_transformer", 5)
    + ")"
)

SAVE_BEST_PARAMS_SQL = _STATES + f"""
SELECT study_id, family, trial_id, number, value FROM (
  SELECT *, row_number() OVER (PARTITION BY study_id, family ORDER BY value DESC, number ASC) AS rn
  FROM states WHERE {_KNOWN_COMPLETE})
WHERE rn = 1
"""
