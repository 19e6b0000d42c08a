"""Reference SQL for the passenger jobs in ``passengers.py``.

Each constant states, in plain SQL over the raw tables (registered as views
named ``labelled_passengers`` and ``unlabelled_passengers``), what the job of
the same name returns. They run in DuckDB and serve as independent checks of
the DataFrame implementations.
"""

from steerage import recipe as R


def nan_test(column: str) -> str:
    """SQL that is true when a double is NaN.

    DuckDB may fold ``isnan`` on a Parquet column to false from the file's
    statistics, so the test compares the value's text instead.
    """
    return f"lower(CAST({column} AS VARCHAR)) = 'nan'"


# Both parts stacked with a part tag.
_RAW = """
raw AS (
  SELECT PassengerId, 'train' AS part, Survived, Pclass, Name, Sex, Age, SibSp, Parch,
         Ticket, Fare, Cabin, Embarked
  FROM labelled_passengers
  UNION ALL
  SELECT PassengerId, 'predict' AS part, CAST(NULL AS INTEGER) AS Survived, Pclass, Name, Sex,
         Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
  FROM unlabelled_passengers
)"""

# Derived columns; NaN ages and fares and empty ports become NULL.
_DERIVED = _RAW + """,
titled AS (
  SELECT *, NULLIF(regexp_extract(Name, ' ([A-Za-z]+)\\.', 1), '') AS raw_title FROM raw
),
derived AS (
  SELECT PassengerId, part, Survived, Pclass, Sex,
         CASE WHEN raw_title IN ('Mr', 'Miss', 'Mrs', 'Master') THEN raw_title ELSE 'Other' END AS Title,
         SibSp + Parch + 1 AS FamilySize,
         CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS IsAlone,
         CASE WHEN Cabin IS NULL OR Cabin = '' THEN 'U' ELSE substr(Cabin, 1, 1) END AS Deck,
         CASE WHEN lower(CAST(Age AS VARCHAR)) = 'nan' THEN NULL ELSE Age END AS AgeK,
         CASE WHEN lower(CAST(Fare AS VARCHAR)) = 'nan' THEN NULL ELSE Fare END AS FareK,
         NULLIF(Embarked, '') AS EmbK
  FROM titled
)"""


def _prepared(fit_filter: str) -> str:
    """Prepared features with statistics fitted on rows matching ``fit_filter``."""
    return _DERIVED + f""",
fit AS (SELECT * FROM derived WHERE {fit_filter}),
port AS (
  SELECT EmbK AS mode_port FROM fit WHERE EmbK IS NOT NULL
  GROUP BY EmbK ORDER BY count(*) DESC, EmbK LIMIT 1
),
age_all AS (SELECT median(AgeK) AS global_age FROM fit),
age_grp AS (SELECT Pclass, Title, median(AgeK) AS group_age FROM fit GROUP BY Pclass, Title),
fare_grp AS (SELECT Pclass, median(FareK) AS class_fare FROM fit GROUP BY Pclass),
prepared AS (
  SELECT d.PassengerId, d.part, d.Survived,
         COALESCE(d.AgeK, g.group_age, a.global_age) AS Age,
         COALESCE(d.FareK, f.class_fare) AS Fare,
         d.FamilySize, d.IsAlone, d.Pclass, d.Sex,
         COALESCE(d.EmbK, (SELECT mode_port FROM port)) AS Embarked,
         d.Title, d.Deck
  FROM derived d
  CROSS JOIN age_all a
  LEFT JOIN age_grp g ON g.Pclass = d.Pclass AND g.Title = d.Title
  LEFT JOIN fare_grp f ON f.Pclass = d.Pclass
)"""


# Prepared features with statistics over both parts, as a reusable CTE chain.
PREPARED_CTE = "WITH " + _prepared("TRUE")

# Prepared features with statistics over labelled rows only.
PREPARED_TRAIN_ONLY_CTE = "WITH " + _prepared("part = 'train'")

UNION_PASSENGERS_SQL = "WITH " + _RAW + " SELECT * FROM raw"

PASSENGER_SHAPE_SQL = """
SELECT 'train' AS part, count(*) AS rows, count(DISTINCT PassengerId) AS distinct_ids, 12 AS columns
FROM labelled_passengers
UNION ALL
SELECT 'predict', count(*), count(DISTINCT PassengerId), 11 FROM unlabelled_passengers
"""

PASSENGER_PREVIEW_SQL = "WITH " + _RAW + """,
ranked AS (
  SELECT part, CAST(row_number() OVER (PARTITION BY part ORDER BY PassengerId NULLS FIRST,
           Survived NULLS FIRST, Pclass NULLS FIRST, Name NULLS FIRST, Sex NULLS FIRST,
           Age NULLS FIRST, SibSp NULLS FIRST, Parch NULLS FIRST, Ticket NULLS FIRST,
           Fare NULLS FIRST, Cabin NULLS FIRST, Embarked NULLS FIRST) AS INTEGER) AS rank,
         PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
  FROM raw
)
SELECT * FROM ranked WHERE rank <= 5
"""


def _null_audit_part(table: str, part: str, columns: list[tuple[str, str]]) -> str:
    checks = []
    for name, kind in columns:
        if kind == "number_float":
            cond = f"{name} IS NULL OR {nan_test(name)}"
        elif kind == "text":
            cond = f"{name} IS NULL OR {name} = ''"
        else:
            cond = f"{name} IS NULL"
        checks.append(
            f"SELECT '{part}' AS part, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {cond}) AS missing FROM {table}"
        )
    return "\nUNION ALL\n".join(checks)


_AUDIT_COLUMNS = [
    ("PassengerId", "int"), ("Survived", "int"), ("Pclass", "int"), ("Name", "text"), ("Sex", "text"),
    ("Age", "number_float"), ("SibSp", "int"), ("Parch", "int"), ("Ticket", "text"),
    ("Fare", "number_float"), ("Cabin", "text"), ("Embarked", "text"),
]

NULL_AUDIT_SQL = (
    _null_audit_part("labelled_passengers", "train", _AUDIT_COLUMNS)
    + "\nUNION ALL\n"
    + _null_audit_part("unlabelled_passengers", "predict", [c for c in _AUDIT_COLUMNS if c[0] != "Survived"])
)

EXTRACT_TITLE_SQL = "WITH " + _RAW + """
SELECT PassengerId, part, Name,
       NULLIF(regexp_extract(Name, ' ([A-Za-z]+)\\.', 1), '') AS raw_title,
       CASE WHEN NULLIF(regexp_extract(Name, ' ([A-Za-z]+)\\.', 1), '') IN ('Mr', 'Miss', 'Mrs', 'Master')
            THEN regexp_extract(Name, ' ([A-Za-z]+)\\.', 1) ELSE 'Other' END AS Title
FROM raw
"""

FAMILY_SIZE_SQL = "WITH " + _RAW + """
SELECT PassengerId, part, SibSp, Parch, SibSp + Parch + 1 AS FamilySize,
       CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS IsAlone
FROM raw
"""

CABIN_DECK_SQL = "WITH " + _RAW + """
SELECT PassengerId, part, Cabin,
       CASE WHEN Cabin IS NULL OR Cabin = '' THEN 'U' ELSE substr(Cabin, 1, 1) END AS Deck
FROM raw
"""

FILL_EMBARKED_MODE_SQL = "WITH " + _RAW + """,
port AS (
  SELECT Embarked AS mode_port FROM raw WHERE Embarked IS NOT NULL AND Embarked <> ''
  GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1
)
SELECT PassengerId, part,
       CASE WHEN Embarked IS NULL OR Embarked = '' THEN (SELECT mode_port FROM port) ELSE Embarked END AS Embarked,
       (Embarked IS NULL OR Embarked = '') AS filled
FROM raw
"""

AGE_GROUP_MEDIANS_SQL = "WITH " + _DERIVED + """,
global_age AS (SELECT median(AgeK) AS g FROM derived)
SELECT Pclass, Title, count(*) AS n_rows, count(AgeK) AS n_known,
       median(AgeK) AS group_median,
       COALESCE(median(AgeK), (SELECT g FROM global_age)) AS median_age,
       median(AgeK) IS NULL AS from_global
FROM derived GROUP BY Pclass, Title
"""

IMPUTE_AGE_SQL = "WITH " + _DERIVED + """,
global_age AS (SELECT median(AgeK) AS g FROM derived),
grp AS (SELECT Pclass, Title, COALESCE(median(AgeK), (SELECT g FROM global_age)) AS m
        FROM derived GROUP BY Pclass, Title)
SELECT d.PassengerId, d.part, d.Pclass, d.Title, COALESCE(d.AgeK, g.m) AS Age, d.AgeK IS NULL AS imputed
FROM derived d LEFT JOIN grp g ON g.Pclass = d.Pclass AND g.Title = d.Title
"""

IMPUTE_FARE_BY_CLASS_SQL = "WITH " + _DERIVED + """,
grp AS (SELECT Pclass, median(FareK) AS m FROM derived GROUP BY Pclass)
SELECT d.PassengerId, d.part, d.Pclass, COALESCE(d.FareK, g.m) AS Fare, d.FareK IS NULL AS imputed
FROM derived d LEFT JOIN grp g ON g.Pclass = d.Pclass
"""

PREPARE_FEATURES_SQL = PREPARED_CTE + """
SELECT PassengerId, part, Survived, Age, Fare, FamilySize, IsAlone, Pclass, Sex, Embarked, Title, Deck
FROM prepared
"""

PREPARE_FEATURES_TRAIN_ONLY_SQL = PREPARED_TRAIN_ONLY_CTE + """
SELECT PassengerId, part, Survived, Age, Fare, FamilySize, IsAlone, Pclass, Sex, Embarked, Title, Deck
FROM prepared
"""

NULL_GATE_SQL = PREPARED_CTE + """
SELECT 'Age' AS column_name, count(*) FILTER (WHERE Age IS NULL OR lower(CAST(Age AS VARCHAR)) = 'nan') AS missing FROM prepared
UNION ALL SELECT 'Fare', count(*) FILTER (WHERE Fare IS NULL OR lower(CAST(Fare AS VARCHAR)) = 'nan') FROM prepared
UNION ALL SELECT 'FamilySize', count(*) FILTER (WHERE FamilySize IS NULL) FROM prepared
UNION ALL SELECT 'IsAlone', count(*) FILTER (WHERE IsAlone IS NULL) FROM prepared
UNION ALL SELECT 'Pclass', count(*) FILTER (WHERE Pclass IS NULL) FROM prepared
UNION ALL SELECT 'Sex', count(*) FILTER (WHERE Sex IS NULL) FROM prepared
UNION ALL SELECT 'Embarked', count(*) FILTER (WHERE Embarked IS NULL) FROM prepared
UNION ALL SELECT 'Title', count(*) FILTER (WHERE Title IS NULL) FROM prepared
UNION ALL SELECT 'Deck', count(*) FILTER (WHERE Deck IS NULL) FROM prepared
"""

TITLE_SURVIVAL_SLICE_SQL = PREPARED_CTE + """
SELECT Title, count(*) AS passengers, count(*) FILTER (WHERE Survived = 1) AS survived,
       median(Age) AS median_age
FROM prepared WHERE part = 'train' GROUP BY Title
"""

DEDUPE_PASSENGERS_SQL = "WITH " + _RAW + """,
versions AS (
  SELECT part, PassengerId, count(*) AS n
  FROM raw GROUP BY part, PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
),
per_id AS (
  SELECT part, PassengerId, sum(n) AS rows, count(*) AS versions FROM versions GROUP BY part, PassengerId
)
SELECT part, PassengerId, CAST(rows AS BIGINT) AS rows, versions, versions > 1 AS conflict,
       count(*) OVER (PARTITION BY PassengerId) > 1 AS in_both
FROM per_id
"""

PASSENGER_VALIDATION_SQL = "WITH " + _RAW + """,
flags AS (
  SELECT part, PassengerId, 'age_out_of_range' AS rule FROM raw WHERE NOT lower(CAST(Age AS VARCHAR)) = 'nan' AND (Age < 0 OR Age > 120)
  UNION ALL SELECT part, PassengerId, 'age_nan' FROM raw WHERE lower(CAST(Age AS VARCHAR)) = 'nan'
  UNION ALL SELECT part, PassengerId, 'fare_nan' FROM raw WHERE lower(CAST(Fare AS VARCHAR)) = 'nan'
  UNION ALL SELECT part, PassengerId, 'fare_negative' FROM raw WHERE NOT lower(CAST(Fare AS VARCHAR)) = 'nan' AND Fare < 0
  UNION ALL SELECT part, PassengerId, 'bad_pclass' FROM raw WHERE Pclass IS NULL OR Pclass NOT IN (1, 2, 3)
  UNION ALL SELECT part, PassengerId, 'bad_sex' FROM raw WHERE Sex IS NULL OR Sex NOT IN ('male', 'female')
  UNION ALL SELECT part, PassengerId, 'bad_survived' FROM raw
            WHERE part = 'train' AND (Survived IS NULL OR Survived NOT IN (0, 1))
  UNION ALL SELECT part, PassengerId, 'bad_embarked' FROM raw
            WHERE Embarked IS NOT NULL AND Embarked <> '' AND Embarked NOT IN ('S', 'C', 'Q')
  UNION ALL SELECT part, PassengerId, 'blank_text' FROM raw
            WHERE regexp_full_match(Name, '\\s*') OR regexp_full_match(Cabin, '\\s*') OR regexp_full_match(Embarked, '\\s*') OR regexp_full_match(Ticket, '\\s*')
  UNION ALL SELECT part, PassengerId, 'name_missing' FROM raw WHERE Name IS NULL
  UNION ALL SELECT part, PassengerId, 'no_title' FROM raw
            WHERE Name IS NOT NULL AND NULLIF(regexp_extract(Name, ' ([A-Za-z]+)\\.', 1), '') IS NULL
)
SELECT part, PassengerId, rule, count(*) AS rows FROM flags GROUP BY part, PassengerId, rule
"""

TRAIN_PREDICT_OVERLAP_SQL = """
WITH l AS (SELECT PassengerId, count(*) AS labelled_rows FROM labelled_passengers GROUP BY PassengerId),
     u AS (SELECT PassengerId, count(*) AS unlabelled_rows FROM unlabelled_passengers GROUP BY PassengerId)
SELECT l.PassengerId, labelled_rows, unlabelled_rows FROM l JOIN u USING (PassengerId)
"""


def _long(features: tuple[str, ...], dtype: str) -> str:
    """Value counts of both parts per feature, over the prepared rows."""
    rows = " UNION ALL ".join(f"SELECT part, '{f}' AS feature, CAST({f} AS {dtype}) AS value FROM prepared" for f in features)
    return f"""SELECT feature, value, count(*) FILTER (part = 'train') AS t, count(*) FILTER (part = 'predict') AS p
  FROM ({rows}) GROUP BY feature, value"""


FEATURE_DRIFT_SQL = f"""
WITH prepared AS ({PREPARE_FEATURES_SQL}),
sizes AS (SELECT count(*) FILTER (part = 'train') AS nt, count(*) FILTER (part = 'predict') AS np FROM prepared),
below AS (
  SELECT feature, sum(t) OVER upto AS t, sum(p) OVER upto AS p
  FROM ({_long(R.NUMERIC_FEATURES, 'DOUBLE')}) WINDOW upto AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, max(abs(t / nt - p / np)) AS distance FROM below, sizes GROUP BY feature
UNION ALL
SELECT feature, sum(abs(t / nt - p / np)) / 2 AS distance
FROM ({_long(R.CATEGORICAL_FEATURES, 'VARCHAR')}), sizes GROUP BY feature
"""
