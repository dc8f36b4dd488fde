-- Deposits per calendar month (UTC).
SELECT strftime(timestamp_hour AT TIME ZONE 'UTC', '%Y-%m') AS month,
       coalesce(sum(deposit_amount_eur), 0) AS deposit_total,
       count(deposit_amount_eur) AS deposits
FROM finance_hourly GROUP BY 1
