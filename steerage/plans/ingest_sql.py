"""Reference SQL for ``load_tuned_params`` in ``ingest.py``, using DuckDB's
JSON functions over ``param_files`` and ``search_space``."""

LOAD_TUNED_PARAMS_SQL = """
WITH docs AS (
  SELECT file_id, body FROM param_files
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
),
space AS (
  SELECT DISTINCT family, param FROM search_space
  WHERE family IN ('ft_transformer', 'lightgbm', 'logistic_regression')
),
pairs AS (
  SELECT d.file_id, s.family, s.param,
         json_type(d.body, '$.' || s.family) AS family_type,
         json_type(d.body, '$.' || s.family || '.' || s.param) AS value_type,
         json_extract(d.body, '$.' || s.family || '.' || s.param) AS node
  FROM docs d CROSS JOIN space s
)
SELECT file_id, family, param,
       CASE WHEN value_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(node AS DOUBLE)
            WHEN value_type = 'VARCHAR' THEN TRY_CAST(node ->> '$' AS DOUBLE) END AS value,
       CASE WHEN value_type = 'VARCHAR' THEN node ->> '$' END AS text
FROM pairs WHERE family_type = 'OBJECT' AND value_type IS NOT NULL
"""
