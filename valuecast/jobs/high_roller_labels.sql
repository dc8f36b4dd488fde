-- Players above the interpolated 95th percentile of lifetime deposits.
WITH t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS total
           FROM finance_hourly GROUP BY client_id),
     q AS (SELECT quantile_cont(total, 0.95) AS threshold FROM t)
SELECT client_id, total AS total_deposit, threshold, total > threshold AS label
FROM t, q
