-- Distinct messages of boat_data, boats_detected and ops_alerts.
SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_traffic
WHERE topic IN ('boat_data', 'boats_detected', 'ops_alerts')
