-- The first ten distinct JSON messages in arrival order.
WITH k AS (
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM topic_traffic
), t AS (
    SELECT *, CASE WHEN value IS NULL THEN '' ELSE try(decode(value)) END AS txt FROM m
)
SELECT topic, "partition", "offset", ts, value,
       CASE WHEN txt IS NULL THEN 'binary'
            WHEN left(txt, 1) IN ('{', '[') AND json_valid(txt) THEN 'json'
            WHEN regexp_full_match(txt, '[0-9]+(\.[0-9]*)?') THEN 'number'
            ELSE 'text' END AS kind
FROM t
)
SELECT CAST(row_number() OVER (ORDER BY ts, topic, "partition", "offset") AS INTEGER) AS rank,
       topic, "partition", "offset", value
FROM k WHERE kind = 'json'
ORDER BY ts, topic, "partition", "offset" LIMIT 10
