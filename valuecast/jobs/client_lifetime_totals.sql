-- Lifetime deposit and withdrawal totals and counts per finance player.
SELECT client_id, count(*) AS rows,
       coalesce(sum(deposit_amount_eur), 0) AS deposit_total,
       count(deposit_amount_eur) AS deposit_count,
       coalesce(sum(withdrawal_amount_eur), 0) AS withdrawal_total,
       count(withdrawal_amount_eur) AS withdrawal_count
FROM finance_hourly GROUP BY client_id
