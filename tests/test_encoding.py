import math

import pytest
from steerage.plans import encoding as E
from steerage.plans import encoding_sql as S

from .oracle import assert_same_rows

CASES = [
    (E.standardize_numeric, S.STANDARDIZE_NUMERIC_SQL),
    (E.category_vocabulary, S.CATEGORY_VOCABULARY_SQL),
    (E.ordinal_encode, S.ORDINAL_ENCODE_SQL),
    (E.one_hot_design_matrix, S.ONE_HOT_DESIGN_MATRIX_SQL),
    (E.mark_categorical_columns, S.MARK_CATEGORICAL_COLUMNS_SQL),
    (E.pack_model_inputs, S.PACK_MODEL_INPUTS_SQL),
    (E.unseen_category_report, S.UNSEEN_CATEGORY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def _labelled(spark, n=997):
    # Made-up rows with repeated ids and fully repeated rows.
    ids = [i // 3 if i % 50 == 0 else i for i in range(n)]
    rows = [(pid, pid % 7 == 0 or pid % 3 == 0) for pid in ids]
    rows += rows[:40]
    return spark.createDataFrame(
        [(pid, int(lab), float(pid % 11)) for pid, lab in rows], "PassengerId long, Survived int, Age double"
    )
