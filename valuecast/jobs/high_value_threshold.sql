-- 95th percentile of lifetime deposits with and without zero totals.
WITH t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS total
           FROM finance_hourly GROUP BY client_id)
SELECT count(*) AS players, quantile_cont(total, 0.95) AS p95,
       quantile_cont(total, 0.95) FILTER (WHERE total <> 0) AS p95_nonzero,
       avg(total) AS mean_total,
       avg(total) FILTER (WHERE total <> 0) AS mean_nonzero
FROM t
