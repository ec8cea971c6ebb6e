-- Distinct messages per topic with first and last broker time.
SELECT topic, count(*) AS messages, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_traffic)
GROUP BY topic
