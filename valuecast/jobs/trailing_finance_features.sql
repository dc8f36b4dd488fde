-- Finance sums and counts per calendar window before 2023-06-01.
WITH w("window", secs) AS (VALUES ('3_hours', 10800), ('12_hours', 43200),
       ('1_day', 86400), ('2_days', 172800), ('1_week', 604800),
       ('1_month', 2592000), ('2_month', 5184000)),
     c AS (SELECT TIMESTAMPTZ '2023-06-01 00:00:00+00' AS cutoff)
SELECT w."window", f.client_id, count(*) AS rows,
       coalesce(sum(deposit_amount_eur), 0) AS deposit_sum,
       count(deposit_amount_eur) AS deposit_count,
       coalesce(sum(withdrawal_amount_eur), 0) AS withdrawal_sum,
       count(withdrawal_amount_eur) AS withdrawal_count,
       coalesce(sum(paid_bonus_amount_eur), 0) AS paid_bonus_sum,
       count(paid_bonus_amount_eur) AS paid_bonus_count,
       coalesce(sum(cashback_bonus_amount_eur), 0) AS cashback_sum,
       count(cashback_bonus_amount_eur) AS cashback_count
FROM finance_hourly f, w, c
WHERE f.timestamp_hour >= c.cutoff - to_seconds(w.secs)
  AND f.timestamp_hour < c.cutoff
GROUP BY w."window", f.client_id
