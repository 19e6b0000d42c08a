"""Reference SQL for the encoding jobs in ``encoding.py``, over the raw
passenger tables; see ``passengers_sql`` for the shared preparation."""

from steerage.plans.passengers_sql import PREPARED_CTE

_STATS = PREPARED_CTE + """,
train AS (SELECT * FROM prepared WHERE part = 'train'),
moments AS (
  SELECT avg(Age) AS m_age, stddev_pop(Age) AS s_age, avg(Fare) AS m_fare, stddev_pop(Fare) AS s_fare,
         avg(FamilySize) AS m_fs, stddev_pop(FamilySize) AS s_fs,
         avg(IsAlone) AS m_al, stddev_pop(IsAlone) AS s_al
  FROM train
),
scaled AS (
  SELECT p.*,
         (Age - m_age) / CASE WHEN s_age = 0 THEN 1 ELSE s_age END AS z_age,
         (Fare - m_fare) / CASE WHEN s_fare = 0 THEN 1 ELSE s_fare END AS z_fare,
         (FamilySize - m_fs) / CASE WHEN s_fs = 0 THEN 1 ELSE s_fs END AS z_fs,
         (IsAlone - m_al) / CASE WHEN s_al = 0 THEN 1 ELSE s_al END AS z_al
  FROM prepared p CROSS JOIN moments
),
vocab AS (
  SELECT 'Pclass' AS feature, CAST(Pclass AS VARCHAR) AS value, row_number() OVER (ORDER BY Pclass) - 1 AS code, n
  FROM (SELECT Pclass, count(*) AS n FROM train WHERE Pclass IS NOT NULL GROUP BY Pclass)
  UNION ALL
  SELECT 'Sex', Sex, row_number() OVER (ORDER BY Sex) - 1, n
  FROM (SELECT Sex, count(*) AS n FROM train WHERE Sex IS NOT NULL GROUP BY Sex)
  UNION ALL
  SELECT 'Embarked', Embarked, row_number() OVER (ORDER BY Embarked) - 1, n
  FROM (SELECT Embarked, count(*) AS n FROM train WHERE Embarked IS NOT NULL GROUP BY Embarked)
  UNION ALL
  SELECT 'Title', Title, row_number() OVER (ORDER BY Title) - 1, n
  FROM (SELECT Title, count(*) AS n FROM train WHERE Title IS NOT NULL GROUP BY Title)
  UNION ALL
  SELECT 'Deck', Deck, row_number() OVER (ORDER BY Deck) - 1, n
  FROM (SELECT Deck, count(*) AS n FROM train WHERE Deck IS NOT NULL GROUP BY Deck)
),
mode_code AS (
  SELECT feature, arg_max(code, n * 1000000 - code) AS code FROM vocab GROUP BY feature
),
coded AS (
  SELECT s.*,
         vp.code AS c_pclass, vs.code AS c_sex, ve.code AS c_emb, vt.code AS c_title, vd.code AS c_deck
  FROM scaled s
  LEFT JOIN vocab vp ON vp.feature = 'Pclass' AND vp.value = CAST(s.Pclass AS VARCHAR)
  LEFT JOIN vocab vs ON vs.feature = 'Sex' AND vs.value = s.Sex
  LEFT JOIN vocab ve ON ve.feature = 'Embarked' AND ve.value = s.Embarked
  LEFT JOIN vocab vt ON vt.feature = 'Title' AND vt.value = s.Title
  LEFT JOIN vocab vd ON vd.feature = 'Deck' AND vd.value = s.Deck
)"""

STANDARDIZE_NUMERIC_SQL = _STATS + """
SELECT PassengerId, part, z_age AS Age, z_fare AS Fare, z_fs AS FamilySize, z_al AS IsAlone FROM scaled
"""

CATEGORY_VOCABULARY_SQL = _STATS + """
SELECT feature, value, CAST(code AS INTEGER) AS code,
       CAST(count(*) OVER (PARTITION BY feature) AS INTEGER) AS cardinality
FROM vocab
"""

ORDINAL_ENCODE_SQL = _STATS + """
SELECT PassengerId, part,
       CAST(COALESCE(c_pclass, -1) AS INTEGER) AS Pclass, CAST(COALESCE(c_sex, -1) AS INTEGER) AS Sex,
       CAST(COALESCE(c_emb, -1) AS INTEGER) AS Embarked, CAST(COALESCE(c_title, -1) AS INTEGER) AS Title,
       CAST(COALESCE(c_deck, -1) AS INTEGER) AS Deck
FROM coded
"""

ONE_HOT_DESIGN_MATRIX_SQL = _STATS + """,
lists AS (
  SELECT list(value ORDER BY code) FILTER (WHERE feature = 'Pclass') AS v_pclass,
         list(value ORDER BY code) FILTER (WHERE feature = 'Sex') AS v_sex,
         list(value ORDER BY code) FILTER (WHERE feature = 'Embarked') AS v_emb,
         list(value ORDER BY code) FILTER (WHERE feature = 'Title') AS v_title,
         list(value ORDER BY code) FILTER (WHERE feature = 'Deck') AS v_deck
  FROM vocab
)
SELECT PassengerId, part,
       list_concat(
         [z_age, z_fare, z_fs, z_al],
         list_transform(v_pclass, lambda v: CASE WHEN CAST(Pclass AS VARCHAR) = v THEN 1.0 ELSE 0.0 END),
         list_transform(v_sex, lambda v: CASE WHEN Sex = v THEN 1.0 ELSE 0.0 END),
         list_transform(v_emb, lambda v: CASE WHEN Embarked = v THEN 1.0 ELSE 0.0 END),
         list_transform(v_title, lambda v: CASE WHEN Title = v THEN 1.0 ELSE 0.0 END),
         list_transform(v_deck, lambda v: CASE WHEN Deck = v THEN 1.0 ELSE 0.0 END)
       )::DOUBLE[] AS features
FROM scaled CROSS JOIN lists
"""

MARK_CATEGORICAL_COLUMNS_SQL = _STATS + """,
card AS (SELECT feature, CAST(count(*) AS INTEGER) AS cardinality FROM vocab GROUP BY feature),
roles(feature, position, role) AS (
  VALUES ('Age', 0, 'numeric'), ('Fare', 1, 'numeric'), ('FamilySize', 2, 'numeric'), ('IsAlone', 3, 'numeric'),
         ('Pclass', 4, 'categorical'), ('Sex', 5, 'categorical'), ('Embarked', 6, 'categorical'),
         ('Title', 7, 'categorical'), ('Deck', 8, 'categorical')
)
SELECT r.feature, CAST(r.position AS INTEGER) AS position, r.role,
       CASE WHEN r.role = 'categorical' THEN COALESCE(c.cardinality, 0) END AS cardinality
FROM roles r LEFT JOIN card c ON c.feature = r.feature
"""

PACK_MODEL_INPUTS_SQL = _STATS + """
SELECT PassengerId, part,
       [CAST(z_age AS FLOAT), CAST(z_fare AS FLOAT), CAST(z_fs AS FLOAT), CAST(z_al AS FLOAT)] AS x_num,
       [CAST(COALESCE(c_pclass, (SELECT code FROM mode_code WHERE feature = 'Pclass')) AS BIGINT),
        CAST(COALESCE(c_sex, (SELECT code FROM mode_code WHERE feature = 'Sex')) AS BIGINT),
        CAST(COALESCE(c_emb, (SELECT code FROM mode_code WHERE feature = 'Embarked')) AS BIGINT),
        CAST(COALESCE(c_title, (SELECT code FROM mode_code WHERE feature = 'Title')) AS BIGINT),
        CAST(COALESCE(c_deck, (SELECT code FROM mode_code WHERE feature = 'Deck')) AS BIGINT)] AS x_cat,
       CAST(Survived AS FLOAT) AS y
FROM coded
"""

UNSEEN_CATEGORY_REPORT_SQL = _STATS + """,
pred AS (
  SELECT 'Pclass' AS feature, CAST(Pclass AS VARCHAR) AS value FROM prepared WHERE part = 'predict'
  UNION ALL SELECT 'Sex', Sex FROM prepared WHERE part = 'predict'
  UNION ALL SELECT 'Embarked', Embarked FROM prepared WHERE part = 'predict'
  UNION ALL SELECT 'Title', Title FROM prepared WHERE part = 'predict'
  UNION ALL SELECT 'Deck', Deck FROM prepared WHERE part = 'predict'
)
SELECT feature, value, count(*) AS predict_rows
FROM pred WHERE value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM vocab v WHERE v.feature = pred.feature AND v.value = pred.value)
GROUP BY feature, value
"""
