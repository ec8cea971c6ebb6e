-- Reported velocity of a fix against the velocity implied by the next fix (r1.t > r0.t).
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
), p AS (
    SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py, lag(t) OVER w AS pt, lag(vx) OVER w AS pvx,
           lag(vy) OVER w AS pvy
    FROM s WINDOW w AS (PARTITION BY name ORDER BY ts, topic, "partition", "offset")
), v AS (
    SELECT topic, "partition", "offset", name, (x - px) / (t - pt) AS derived_vx, (y - py) / (t - pt) AS derived_vy,
           pvx AS reported_vx, pvy AS reported_vy
    FROM p WHERE pt IS NOT NULL AND t > pt
)
SELECT *, sqrt((derived_vx - reported_vx) * (derived_vx - reported_vx)
               + (derived_vy - reported_vy) * (derived_vy - reported_vy)) AS gap
FROM v
