-- Running deposits per player in hour order, rows of one hour together.
SELECT client_id, timestamp_hour, deposit_amount_eur,
       sum(coalesce(deposit_amount_eur, 0)) OVER (
         PARTITION BY client_id ORDER BY timestamp_hour
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_deposit
FROM finance_hourly
