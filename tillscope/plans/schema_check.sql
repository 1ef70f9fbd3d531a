-- Raw columns and types compared with the data dictionary.
WITH actual AS (
    SELECT table_name, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                          WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual_type
    FROM information_schema.columns
    WHERE table_name IN ('merchants', 'historical_transactions', 'new_transactions')
),
expected AS (
    SELECT DISTINCT ON (table_name, column_name) table_name, column_name, data_type AS expected_type
    FROM (SELECT table_name, column_name, data_type FROM data_dictionary
          UNION ALL
          SELECT 'new_transactions', column_name, data_type FROM data_dictionary
          WHERE table_name = 'historical_transactions')
    WHERE table_name IN ('merchants', 'historical_transactions', 'new_transactions')
)
SELECT coalesce(e.table_name, a.table_name) AS table_name,
       coalesce(e.column_name, a.column_name) AS column_name, e.expected_type, a.actual_type,
       CASE WHEN a.actual_type IS NULL THEN 'missing'
            WHEN e.expected_type IS NULL THEN 'undocumented'
            WHEN lower(e.expected_type) = lower(a.actual_type) THEN 'ok'
            ELSE 'type_mismatch' END AS status
FROM expected e FULL OUTER JOIN actual a
  ON e.table_name = a.table_name AND e.column_name = a.column_name
