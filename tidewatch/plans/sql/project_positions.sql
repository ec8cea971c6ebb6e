-- Each speedboat's latest report dead-reckoned 0, 10, 60 and 300 seconds ahead.
WITH s AS (
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM speedboat_reports
), t AS (
    SELECT *, try(decode(value)) AS txt FROM m
), j AS (
    SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM t
)
SELECT topic, "partition", "offset", ts, j ->> '$.Name' AS name,
       CAST(j -> '$.Position.x' AS DOUBLE) AS x, CAST(j -> '$.Position.y' AS DOUBLE) AS y,
       CAST(j -> '$.Velocity.x' AS DOUBLE) AS vx, CAST(j -> '$.Velocity.y' AS DOUBLE) AS vy,
       CAST(j -> '$.Timestamp' AS DOUBLE) AS t
FROM j
WHERE json_type(j) = 'OBJECT'
  AND json_type(j, '$.Name') = 'VARCHAR'
  AND json_type(j, '$.Position') = 'OBJECT'
  AND json_type(j, '$.Position.x') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
  AND json_type(j, '$.Position.y') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
  AND json_type(j, '$.Velocity') = 'OBJECT'
  AND json_type(j, '$.Velocity.x') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
  AND json_type(j, '$.Velocity.y') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
  AND json_type(j, '$.Timestamp') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
), last AS (
    SELECT * FROM s
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY ts DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT name, h AS horizon, x + vx * h AS x, y + vy * h AS y, t + h AS t
FROM last, (VALUES (0.0), (10.0), (60.0), (300.0)) AS hs(h)
