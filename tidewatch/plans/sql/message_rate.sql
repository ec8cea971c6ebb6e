-- Messages per hour tick per topic and their ten-tick average, idle ticks as zero.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM topic_traffic
), b AS (
    SELECT topic, min(ts) AS t0, max(ts) AS t1 FROM m GROUP BY topic
), c AS (
    SELECT m.topic, CAST(floor((epoch_us(ts) - epoch_us(t0)) / 3600000000) AS BIGINT) AS k, count(*) AS messages
    FROM m JOIN b USING (topic) GROUP BY ALL
), ticks AS (
    SELECT topic, t0, UNNEST(generate_series(0, CAST(floor((epoch_us(t1) - epoch_us(t0)) / 3600000000) AS BIGINT))) AS k
    FROM b
), g AS (
    SELECT ticks.topic, t0, ticks.k, coalesce(c.messages, 0) AS messages
    FROM ticks LEFT JOIN c ON c.topic = ticks.topic AND c.k = ticks.k
)
SELECT topic, make_timestamptz(epoch_us(t0) + k * 3600000000) AS tick_start, messages,
       floor(10 * sum(messages) OVER (PARTITION BY topic ORDER BY k ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
             / least(k + 1, 10) + 0.5) / 10 AS rate
FROM g
