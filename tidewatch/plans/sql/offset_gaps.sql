-- Runs of missing offsets between the smallest and largest present offset of each partition.
WITH o AS (
    SELECT DISTINCT 'speedboat_reports' AS "table", topic, "partition", "offset" FROM speedboat_reports
    UNION ALL SELECT DISTINCT 'sailboat_reports', topic, "partition", "offset" FROM sailboat_reports
    UNION ALL SELECT DISTINCT 'boat_feed', topic, "partition", "offset" FROM boat_feed
    UNION ALL SELECT DISTINCT 'topic_traffic', topic, "partition", "offset" FROM topic_traffic
), p AS (
    SELECT *, lag("offset") OVER (PARTITION BY "table", topic, "partition" ORDER BY "offset") AS prev FROM o
)
SELECT "table", topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
