-- STD + 4 weeks predictions with listed players and the manual deposit rule forced to true.
WITH s AS (SELECT client_id, score FROM saved_scores WHERE model = 'std+4w'),
l AS (SELECT DISTINCT client_id FROM id_lists WHERE list_name = 'override'),
t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS total
      FROM finance_hourly GROUP BY client_id),
x AS (SELECT row_number() OVER (PARTITION BY client_id ORDER BY timestamp_hour) AS rn,
             client_id, timestamp_hour FROM finance_hourly),
m AS (SELECT client_id, max(timestamp_hour) FILTER (WHERE rn = 2) + INTERVAL 28 DAY AS e
      FROM x GROUP BY client_id),
e AS (SELECT m.client_id, sum(f.deposit_amount_eur) AS early, count(f.client_id) AS n
      FROM m LEFT JOIN finance_hourly f ON f.client_id = m.client_id AND f.timestamp_hour < m.e
      WHERE m.e IS NOT NULL GROUP BY m.client_id),
r AS (SELECT e.client_id, t.total > 500 AND n > 0 AND coalesce(early, 0) > 100
             AND coalesce(early, 0) < 250 AS rule
      FROM e JOIN t ON t.client_id = e.client_id)
SELECT s.client_id, s.score > 0.25 AS model_prediction,
       (l.client_id IS NOT NULL) OR coalesce(r.rule, false) OR s.score > 0.25 AS prediction,
       CASE WHEN l.client_id IS NOT NULL THEN 'listed'
            WHEN coalesce(r.rule, false) THEN 'rule' END AS override_reason
FROM s LEFT JOIN l ON l.client_id = s.client_id LEFT JOIN r ON r.client_id = s.client_id
