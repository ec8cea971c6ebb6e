-- Payload kind of every distinct message: binary, json, number or text.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM topic_traffic
), t AS (
    SELECT *, CASE WHEN value IS NULL THEN '' ELSE try(decode(value)) END AS txt FROM m
)
SELECT topic, "partition", "offset",
       CASE WHEN txt IS NULL THEN 'binary'
            WHEN left(txt, 1) IN ('{', '[') AND json_valid(txt) THEN 'json'
            WHEN regexp_full_match(txt, '[0-9]+(\.[0-9]*)?') THEN 'number'
            ELSE 'text' END AS kind
FROM t
