-- Dashboard colour of every decoded unified boat record.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM boat_feed
), t AS (
    SELECT *, try(decode(value)) AS txt FROM m
), j AS (
    SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM t
), ok AS (
    SELECT *,
           coalesce(json_type(j, '$.Type'), 'NULL') AS tt, coalesce(json_type(j, '$.Velocity'), 'NULL') AS vt,
           coalesce(json_type(j, '$.Orientation'), 'NULL') AS ot, coalesce(json_type(j, '$.Colliding'), 'NULL') AS ct
    FROM j
    WHERE json_type(j) = 'OBJECT'
      AND json_type(j, '$.Name') = 'VARCHAR'
      AND json_type(j, '$.Position') = 'OBJECT'
      AND json_type(j, '$.Position.x') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
      AND json_type(j, '$.Position.y') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
      AND json_type(j, '$.Timestamp') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
), boats AS (
    SELECT topic, "partition", "offset", ts, j ->> '$.Name' AS name,
           CASE WHEN tt = 'VARCHAR' THEN j ->> '$.Type' END AS type,
           CAST(j -> '$.Position.x' AS DOUBLE) AS x, CAST(j -> '$.Position.y' AS DOUBLE) AS y,
           CASE WHEN vt = 'OBJECT' THEN CAST(j -> '$.Velocity.x' AS DOUBLE) END AS vx,
           CASE WHEN vt = 'OBJECT' THEN CAST(j -> '$.Velocity.y' AS DOUBLE) END AS vy,
           CASE WHEN ot <> 'NULL' THEN CAST(j -> '$.Orientation' AS DOUBLE) END AS orientation,
           CAST(j -> '$.Timestamp' AS DOUBLE) AS t,
           coalesce(CASE WHEN ct = 'BOOLEAN' THEN CAST(j -> '$.Colliding' AS BOOLEAN) END, false) AS colliding
    FROM ok
    WHERE tt IN ('VARCHAR', 'NULL')
      AND ot IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'NULL')
      AND ct IN ('BOOLEAN', 'NULL')
      AND (vt = 'NULL' OR (vt = 'OBJECT'
           AND json_type(j, '$.Velocity.x') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
           AND json_type(j, '$.Velocity.y') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')))
)
SELECT topic, "partition", "offset", name, type, colliding,
       CASE WHEN colliding THEN '#FF0000' WHEN type = 'Sailboat' THEN '#00FF00'
            WHEN type = 'speedboat' THEN '#0000FF' ELSE '#9a9a9a' END AS colour
FROM boats
