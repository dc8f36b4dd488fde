-- First hour each player's running deposits exceed the 95th-percentile total.
WITH t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS total
           FROM finance_hourly GROUP BY client_id),
q AS (SELECT quantile_cont(total, 0.95) AS threshold FROM t),
r AS (SELECT client_id, timestamp_hour,
             sum(coalesce(deposit_amount_eur, 0)) OVER (
               PARTITION BY client_id ORDER BY timestamp_hour
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM finance_hourly)
SELECT client_id, min(timestamp_hour) FILTER (WHERE running > q.threshold) AS crossed_at
FROM r, q GROUP BY client_id
