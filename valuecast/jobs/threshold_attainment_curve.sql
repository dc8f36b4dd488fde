-- Share and cumulative share of high-value players by whole months to reach the threshold.
WITH t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS total
           FROM finance_hourly GROUP BY client_id),
q AS (SELECT quantile_cont(total, 0.95) FILTER (WHERE total <> 0) AS threshold FROM t),
r AS (SELECT client_id, timestamp_hour,
             sum(coalesce(deposit_amount_eur, 0)) OVER (
               PARTITION BY client_id ORDER BY timestamp_hour
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM finance_hourly),
g AS (SELECT r.client_id,
             floor((epoch_us(min(timestamp_hour) FILTER (WHERE running >= q.threshold))
                    - epoch_us(min(timestamp_hour))) / 86400000000) / 30.0 AS months
      FROM r JOIN t ON t.client_id = r.client_id, q
      WHERE t.total > q.threshold GROUP BY r.client_id),
n AS (SELECT count(*) AS high FROM g),
k AS (SELECT range - 1 AS k FROM range(0, 24)),
c AS (SELECT k.k,
             count(g.months) FILTER (WHERE (g.months >= k.k AND g.months < k.k + 1)
                                        OR (k.k = 22 AND g.months = 23)) AS players
      FROM k LEFT JOIN g ON g.months >= -1 AND g.months <= 23 GROUP BY k.k),
p AS (SELECT k, players,
             CASE WHEN sum(players) OVER () = 0 THEN 0
                  ELSE 100.0 * players / sum(players) OVER () END AS percent FROM c)
SELECT k, players, percent,
       sum(percent) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_percent,
       CASE WHEN k < 0 THEN NULL WHEN n.high = 0 THEN 0 ELSE 100.0 * players / n.high END AS bar_percent
FROM p, n
