-- Pairwise sailboat velocity rows whose components are numbers or infinities.
WITH fixes AS (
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
), pairs AS (
    SELECT topic, "partition", "offset", name, t,  x, y,
           lag(x) OVER w AS px, lag(y) OVER w AS py, lag(t) OVER w AS pt
    FROM fixes
    WINDOW w AS (PARTITION BY name ORDER BY ts, topic, "partition", "offset")
), v AS (
    SELECT topic, "partition", "offset", name, px AS x, py AS y, pt AS t,
           CASE WHEN t - pt <> 0 THEN (x - px) / (t - pt)
                WHEN x - px = 0 THEN 'NaN'::DOUBLE WHEN x - px > 0 THEN 'Infinity'::DOUBLE
                ELSE '-Infinity'::DOUBLE END AS vx,
           CASE WHEN t - pt <> 0 THEN (y - py) / (t - pt)
                WHEN y - py = 0 THEN 'NaN'::DOUBLE WHEN y - py > 0 THEN 'Infinity'::DOUBLE
                ELSE '-Infinity'::DOUBLE END AS vy
    FROM pairs WHERE pt IS NOT NULL
)
SELECT * EXCLUDE (defined) FROM (
SELECT topic, "partition", "offset", name, 'Sailboat' AS type, x, y, vx, vy,
       CASE WHEN isnan(vx) OR isnan(vy) THEN 'NaN'::DOUBLE ELSE atan2(vy, vx) END AS orientation, t,
       NOT (isnan(vx) OR isnan(vy)) AS defined
FROM v
) WHERE defined
