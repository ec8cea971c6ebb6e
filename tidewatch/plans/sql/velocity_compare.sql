-- Consecutive-fix and since-first-fix sailboat velocity on the same message.
WITH f AS (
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
), p AS (
    SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py, lag(t) OVER w AS pt,
           first_value(x) OVER w AS ax, first_value(y) OVER w AS ay, first_value(t) OVER w AS t0
    FROM f WINDOW w AS (PARTITION BY name ORDER BY ts, topic, "partition", "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), v AS (
    SELECT topic, "partition", "offset", name,
           CASE WHEN t - pt <> 0 THEN (x - px) / (t - pt) WHEN x - px = 0 THEN 'NaN'::DOUBLE
                WHEN x - px > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS pair_vx,
           CASE WHEN t - pt <> 0 THEN (y - py) / (t - pt) WHEN y - py = 0 THEN 'NaN'::DOUBLE
                WHEN y - py > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS pair_vy,
           CASE WHEN t = t0 THEN 'NaN'::DOUBLE ELSE (x - ax) / (t - t0) END AS anchor_vx,
           CASE WHEN t = t0 THEN 'NaN'::DOUBLE ELSE (y - ay) / (t - t0) END AS anchor_vy
    FROM p WHERE pt IS NOT NULL
)
SELECT *, CASE WHEN isfinite(pair_vx) AND isfinite(pair_vy) AND isfinite(anchor_vx) AND isfinite(anchor_vy)
               THEN sqrt((pair_vx - anchor_vx) * (pair_vx - anchor_vx) + (pair_vy - anchor_vy) * (pair_vy - anchor_vy))
               ELSE 'NaN'::DOUBLE END AS gap
FROM v
