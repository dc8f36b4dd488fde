-- Summed net amounts per player under both NULL rules.
SELECT client_id,
       coalesce(sum(deposit_amount_eur - withdrawal_amount_eur), 0) AS net_propagate,
       sum(coalesce(deposit_amount_eur, 0) - coalesce(withdrawal_amount_eur, 0)) AS net_zero
FROM finance_hourly GROUP BY client_id
