-- Open-ended look-back windows from 2023-06-01 (rows after it count too).
WITH w("window", days) AS (VALUES ('last_week', 7), ('last_3_weeks', 21),
       ('last_2_months', 60), ('last_half_year', 182), ('last_year', 365),
       ('last_2_years', 730))
SELECT w."window", f.client_id, count(*) AS rows,
       coalesce(sum(deposit_amount_eur), 0) AS deposit_sum,
       count(deposit_amount_eur) AS deposit_count,
       coalesce(sum(withdrawal_amount_eur), 0) AS withdrawal_sum,
       count(withdrawal_amount_eur) AS withdrawal_count
FROM finance_hourly f, w
WHERE f.timestamp_hour >= TIMESTAMPTZ '2023-06-01 00:00:00+00' - to_days(w.days)
GROUP BY w."window", f.client_id
