import datetime

import pytest
from steerage.plans import tuning as J
from steerage.plans import tuning_sql as Q

from .oracle import assert_same_rows

CASES = [
    (J.merge_trial_states, Q.MERGE_TRIAL_STATES_SQL),
    (J.trial_state_summary, Q.TRIAL_STATE_SUMMARY_SQL),
    (J.optimization_history, Q.OPTIMIZATION_HISTORY_SQL),
    (J.resume_study, Q.RESUME_STUDY_SQL),
    (J.check_trial_params, Q.CHECK_TRIAL_PARAMS_SQL),
    (J.save_best_params, Q.SAVE_BEST_PARAMS_SQL),
    (J.tree_early_stopping, Q.TREE_EARLY_STOPPING_SQL),
    (J.transformer_early_stopping, Q.TRANSFORMER_EARLY_STOPPING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def _curve(spark, losses):
    t = datetime.datetime(2026, 1, 1)
    rows = [(1, i, "val", v, 0.5 + i / 1000, t + datetime.timedelta(seconds=i)) for i, v in enumerate(losses)]
    return spark.createDataFrame(
        rows, "trial_id long, step int, split string, loss double, accuracy double, logged_at timestamp_ntz"
    )
