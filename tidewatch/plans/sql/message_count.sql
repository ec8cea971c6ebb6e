-- Distinct messages of all topics.
SELECT count(*) AS messages FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_traffic)
