import pytest

from steerage.operators import audit
from steerage.plans import passengers as P
from steerage.plans import passengers_sql as S

from .oracle import assert_same_rows

CASES = [
    (P.union_passengers, S.UNION_PASSENGERS_SQL),
    (P.passenger_shape, S.PASSENGER_SHAPE_SQL),
    (P.passenger_preview, S.PASSENGER_PREVIEW_SQL),
    (P.null_audit, S.NULL_AUDIT_SQL),
    (P.extract_title, S.EXTRACT_TITLE_SQL),
    (P.family_size, S.FAMILY_SIZE_SQL),
    (P.cabin_deck, S.CABIN_DECK_SQL),
    (P.fill_embarked_mode, S.FILL_EMBARKED_MODE_SQL),
    (P.age_group_medians, S.AGE_GROUP_MEDIANS_SQL),
    (P.impute_age, S.IMPUTE_AGE_SQL),
    (P.impute_fare_by_class, S.IMPUTE_FARE_BY_CLASS_SQL),
    (P.prepare_features, S.PREPARE_FEATURES_SQL),
    (P.prepare_features_train_only, S.PREPARE_FEATURES_TRAIN_ONLY_SQL),
    (P.feature_drift, S.FEATURE_DRIFT_SQL),
    (P.null_gate, S.NULL_GATE_SQL),
    (P.title_survival_slice, S.TITLE_SURVIVAL_SLICE_SQL),
    (P.dedupe_passengers, S.DEDUPE_PASSENGERS_SQL),
    (P.passenger_validation, S.PASSENGER_VALIDATION_SQL),
    (P.train_predict_overlap, S.TRAIN_PREDICT_OVERLAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def _approx_ok(spark, df, keys, value, base):
    """Each approximate median is a known value whose rank is within 1%."""
    from steerage.functions.columns import is_known
    from steerage.operators.impute import with_title
    from steerage.sources.tables import read_passengers

    rows = with_title(read_passengers(spark, base)).where(is_known(value))
    values = {}
    for r in rows.select(*keys, value).collect():
        values.setdefault(tuple(r[k] for k in keys), []).append(r[value])
    for r in df.collect():
        vals = values.get(tuple(r[k] for k in keys), [])
        assert r["n_known"] == len(vals)
        if not vals:
            assert r["approx_median"] is None
            continue
        m = r["approx_median"]
        assert m in vals
        below = sum(v < m for v in vals)
        equal = sum(v == m for v in vals)
        n = len(vals)
        assert below <= 0.51 * n and below + equal >= 0.49 * n


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_approx_medians_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    _approx_ok(spark, P.approx_group_medians(spark, base), ["Pclass", "Title"], "Age", base)
    _approx_ok(spark, P.approx_fare_medians(spark, base), ["Pclass"], "Fare", base)


def test_prepared_rows_survive_repartition(spark, tiny_dir):
    from steerage.operators.impute import prepare_features
    from steerage.sources.tables import read_passengers

    base = read_passengers(spark, tiny_dir)
    a = prepare_features(base).collect()
    b = prepare_features(base.repartition(7, "Name")).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_null_gate_names_missing_features(spark):
    from steerage.operators.audit import MissingFeaturesError, null_gate

    df = spark.createDataFrame(
        [(1, "train", 1, float("nan"), 3.0, 1, 1, 1, "male", "S", "Mr", "U"),
         (2, "train", 0, 20.0, None, 1, 1, 1, "male", "S", "Mr", "U")],
        "PassengerId long, part string, Survived int, Age double, Fare double, FamilySize int, IsAlone int, "
        "Pclass int, Sex string, Embarked string, Title string, Deck string",
    )
    with pytest.raises(MissingFeaturesError, match="Age=1, Fare=1"):
        null_gate(df)


def test_edge_rows(spark):
    """Hand-made rows: quotes, first title wins, no-age group, unseen deck,
    lower-case title, zero fare, fractional age."""
    from steerage.operators.impute import prepare_features
    from steerage.sources.tables import union_passengers

    cols = ("PassengerId long, Survived int, Pclass int, Name string, Sex string, Age double, "
            "SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string")
    train = spark.createDataFrame([
        (1, 0, 3, "Ash, Mr. Bo", "male", 20.0, 0, 0, "A", 7.0, None, "S"),
        (2, 1, 3, 'Birch, Mr. Cy "Red"', "male", 31.0, 1, 0, "A", 8.0, None, "C"),
        (3, 0, 3, "Cedar, Mr. Di", "male", None, 0, 0, "A", None, None, None),
        (4, 1, 1, "Elm, Mrs. Ed (Dr. Flo)", "female", 40.0, 1, 2, "A", 80.0, "C23 C25", "C"),
        (5, 1, 1, "Fir, Mlle. Gi", "female", 24.0, 0, 0, "A", 60.0, "B5", "S"),
        (6, 1, 2, "Gum, Master. Hu", "male", None, 1, 1, "A", 20.0, "F G73", "Q"),
        (7, 0, 2, "No Title", "male", 50.0, 0, 0, "A", 0.0, None, "S"),
        (8, 0, 2, "Oak, Miss. Io", "female", 0.5, 0, 1, "A", 13.0, None, "C"),
    ], cols)
    test = spark.createDataFrame([
        (9, 3, "Pine, Mr. Jo", "male", 60.0, 0, 0, "A", 12.0, "T1", "Q"),
        (10, 1, "Yew, mr. Ky", "male", None, 0, 0, "A", None, None, None),
    ], cols.replace("Survived int, ", ""))
    out = {r["PassengerId"]: r for r in prepare_features(union_passengers(train, test)).collect()}
    expect = {
        1: (20, 7, 1, 1, "S", "Mr", "U"), 2: (31, 8, 2, 0, "C", "Mr", "U"),
        3: (31, 8, 1, 1, "C", "Mr", "U"), 4: (40, 80, 4, 0, "C", "Mrs", "C"),
        5: (24, 60, 1, 1, "S", "Other", "B"), 6: (31, 20, 3, 0, "Q", "Master", "F"),
        7: (50, 0, 1, 1, "S", "Other", "U"), 8: (0.5, 13, 2, 0, "C", "Miss", "U"),
        9: (60, 12, 1, 1, "Q", "Mr", "T"), 10: (24, 70, 1, 1, "C", "Other", "U"),
    }
    for pid, (age, fare, fs, alone, emb, title, deck) in expect.items():
        r = out[pid]
        assert (r["Age"], r["Fare"], r["FamilySize"], r["IsAlone"], r["Embarked"], r["Title"], r["Deck"]) == (
            age, fare, fs, alone, emb, title, deck), pid


def test_lookup_join_beyond_the_broadcast_bound(spark):
    from steerage.operators.stats import lookup_join

    # Made-up rows: a lookup table larger than the bound takes the shuffle-join path.
    big = spark.range(100).selectExpr("id % 10 AS k", "id AS v")
    small = spark.range(10).selectExpr("id AS k", "id * 2 AS w")
    checked = {r["v"]: r["w"] for r in lookup_join(big, small, ["k"], max_rows=5).collect()}
    broadcast = {r["v"]: r["w"] for r in lookup_join(big, small, ["k"], max_rows=50).collect()}
    assert checked == broadcast == {v: (v % 10) * 2 for v in range(100)}


def test_every_row_of_conflicting_ids_is_kept_aside(spark, monkeypatch):
    # Made-up passengers: id 1 twice alike and once with another age, id 2 five times alike, in both tables.
    monkeypatch.setattr(audit, "_COPIES", 2)
    columns = "PassengerId long, Survived int, Pclass int, Name string, Sex string, Age double, SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string"
    row = lambda id, age: (id, 0, 3, None, "male", age, 0, 0, "A", float("nan"), None, "S")
    table = spark.createDataFrame([row(1, 5.0)] * 3 + [row(1, 6.0)] + [row(2, None)] * 5, columns)
    rows = audit.marked_duplicates({"train": table, "predict": table.where("PassengerId = 2").drop("Survived")})
    assert sorted((r["part"], r["PassengerId"]) for r in rows.where("NOT conflict").collect()) == [("predict", 2), ("train", 2)]
    assert sorted(r["Age"] for r in rows.where("conflict").collect()) == [5.0, 5.0, 5.0, 6.0]
    assert sorted(map(tuple, audit.dedupe_report(rows).collect())) == [("predict", 2, 5, 1, False, True), ("train", 1, 4, 2, True, False), ("train", 2, 5, 1, False, True)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
