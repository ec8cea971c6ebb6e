-- Boats whose latest flagship row is flagged.
WITH flagged AS (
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
), pairs AS (
    SELECT topic, "partition", "offset", ts, name, x, y, t,
           lag(x) OVER w AS px, lag(y) OVER w AS py, lag(t) OVER w AS pt
    FROM f WINDOW w AS (PARTITION BY name ORDER BY ts, topic, "partition", "offset")
), sv AS (
    SELECT topic, "partition", "offset", ts, name, px AS x, py AS y, pt AS t,
           CASE WHEN t - pt <> 0 THEN (x - px) / (t - pt)
                WHEN x - px = 0 THEN 'NaN'::DOUBLE WHEN x - px > 0 THEN 'Infinity'::DOUBLE
                ELSE '-Infinity'::DOUBLE END AS vx,
           CASE WHEN t - pt <> 0 THEN (y - py) / (t - pt)
                WHEN y - py = 0 THEN 'NaN'::DOUBLE WHEN y - py > 0 THEN 'Infinity'::DOUBLE
                ELSE '-Infinity'::DOUBLE END AS vy
    FROM pairs WHERE pt IS NOT NULL
), fleet AS (
    SELECT topic, "partition", "offset", ts, name, 'speedboat' AS type, x, y, vx, vy, atan2(vy, vx) AS orientation, t
    FROM s
    UNION ALL
    SELECT topic, "partition", "offset", ts, name, 'Sailboat', x, y, vx, vy, atan2(vy, vx), t
    FROM sv WHERE NOT (isnan(vx) OR isnan(vy))
), o AS (
    SELECT *, row_number() OVER (ORDER BY ts, topic, "partition", "offset") AS seq FROM fleet
), iv AS (
    SELECT name, x, y, seq, lead(seq) OVER (PARTITION BY name ORDER BY seq) AS nxt FROM o
), hits AS (
    SELECT DISTINCT a.seq
    FROM o a JOIN iv b ON b.name <> a.name AND b.seq < a.seq AND (b.nxt IS NULL OR a.seq < b.nxt)
    WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 10
)
SELECT topic, "partition", "offset", name, type, x, y, vx, vy, orientation, t, seq,
       seq IN (SELECT seq FROM hits) AS colliding
FROM o
), last AS (
    SELECT * FROM flagged QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1
)
SELECT name, type, x, y, t, topic, "partition", "offset" FROM last WHERE colliding
