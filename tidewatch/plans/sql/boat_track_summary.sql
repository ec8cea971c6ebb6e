-- Per topic and boat: reports, t range, broker time range and path length.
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
), f AS (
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
), fixes AS (
    SELECT topic, "partition", "offset", ts, name, x, y, t FROM s
    UNION ALL
    SELECT topic, "partition", "offset", ts, name, x, y, t FROM f
), p AS (
    SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py, lag(t) OVER w AS pt
    FROM fixes WINDOW w AS (PARTITION BY topic, name ORDER BY ts, "partition", "offset")
)
SELECT topic, name, count(*) AS reports, min(t) AS min_t, max(t) AS max_t, min(ts) AS first_seen,
       max(ts) AS last_seen,
       sum(CASE WHEN px IS NULL THEN 0.0 ELSE sqrt((x - px) * (x - px) + (y - py) * (y - py)) END) AS path_length
FROM p GROUP BY topic, name
