-- Months from first row to reaching the non-zero 95th percentile, for players above it.
WITH t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS total
           FROM finance_hourly GROUP BY client_id),
q AS (SELECT quantile_cont(total, 0.95) FILTER (WHERE total <> 0) AS threshold FROM t),
r AS (SELECT client_id, timestamp_hour,
             sum(coalesce(deposit_amount_eur, 0)) OVER (
               PARTITION BY client_id ORDER BY timestamp_hour
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM finance_hourly),
g AS (SELECT r.client_id, min(timestamp_hour) AS first_row,
             min(timestamp_hour) FILTER (WHERE running >= q.threshold) AS reached_at
      FROM r JOIN t ON t.client_id = r.client_id, q
      WHERE t.total > q.threshold GROUP BY r.client_id)
SELECT client_id, first_row, reached_at,
       floor((epoch_us(reached_at) - epoch_us(first_row)) / 86400000000) / 30.0 AS months
FROM g
