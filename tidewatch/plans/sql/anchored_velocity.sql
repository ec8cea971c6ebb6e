-- Sailboat velocity since the boat's first fix, attached to the newer fix.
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
), a AS (
    SELECT *, first_value(x) OVER w AS ax, first_value(y) OVER w AS ay, first_value(t) OVER w AS t0,
           row_number() OVER w AS k
    FROM fixes
    WINDOW w AS (PARTITION BY name ORDER BY ts, topic, "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), v AS (
    SELECT topic, "partition", "offset", name, x, y, t,
           CASE WHEN t = t0 THEN 'NaN'::DOUBLE ELSE (x - ax) / (t - t0) END AS vx,
           CASE WHEN t = t0 THEN 'NaN'::DOUBLE ELSE (y - ay) / (t - t0) END AS vy
    FROM a WHERE k > 1
)
SELECT topic, "partition", "offset", name, 'sailboat' AS type, x, y, vx, vy,
       CASE WHEN isnan(vx) OR isnan(vy) THEN 'NaN'::DOUBLE ELSE atan2(vy, vx) END AS orientation, t
FROM v
