-- Messages landed more than once, per table.
SELECT 'speedboat_reports' AS "table", topic, "partition", "offset", count(*) AS copies
FROM speedboat_reports GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'sailboat_reports', topic, "partition", "offset", count(*) FROM sailboat_reports GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'boat_feed', topic, "partition", "offset", count(*) FROM boat_feed GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'topic_traffic', topic, "partition", "offset", count(*) FROM topic_traffic GROUP BY ALL HAVING count(*) > 1
