-- Positive deposits made before first exceeding the 95th-percentile total, in unit bins.
WITH t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS total
           FROM finance_hourly GROUP BY client_id),
q AS (SELECT quantile_cont(total, 0.95) AS threshold FROM t),
r AS (SELECT client_id, timestamp_hour,
             sum(coalesce(deposit_amount_eur, 0)) OVER (
               PARTITION BY client_id ORDER BY timestamp_hour
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM finance_hourly),
x AS (SELECT client_id, min(timestamp_hour) FILTER (WHERE running > q.threshold) AS crossed_at
      FROM r, q GROUP BY client_id),
n AS (SELECT f.client_id, count(*) AS n FROM finance_hourly f JOIN x ON x.client_id = f.client_id
      WHERE x.crossed_at IS NOT NULL AND f.deposit_amount_eur > 0 AND f.timestamp_hour < x.crossed_at
      GROUP BY f.client_id),
k AS (SELECT CASE WHEN n = 79 THEN 78 ELSE n END AS k FROM n WHERE n <= 79),
b AS (SELECT range AS k FROM range(0, 79)),
c AS (SELECT b.k, count(k.k) AS players FROM b LEFT JOIN k ON k.k = b.k GROUP BY b.k)
SELECT k AS bin_start, players,
       CASE WHEN sum(players) OVER () = 0 THEN 0 ELSE 100.0 * players / sum(players) OVER () END AS percent
FROM c
