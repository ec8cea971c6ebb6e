-- Valid sailboat fixes: one JSON object with Name (string), Position (object with numeric
-- x, y) and a numeric Timestamp; one row per distinct message.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM sailboat_reports
), t AS (
    SELECT *, try(decode(value)) AS txt FROM m
), j AS (
    SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM t
)
SELECT topic, "partition", "offset", ts, j ->> '$.Name' AS name,
       CAST(j -> '$.Position.x' AS DOUBLE) AS x, CAST(j -> '$.Position.y' AS DOUBLE) AS y,
       CAST(j -> '$.Timestamp' AS DOUBLE) AS t
FROM j
WHERE json_type(j) = 'OBJECT'
  AND json_type(j, '$.Name') = 'VARCHAR'
  AND json_type(j, '$.Position') = 'OBJECT'
  AND json_type(j, '$.Position.x') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
  AND json_type(j, '$.Position.y') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
  AND json_type(j, '$.Timestamp') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
