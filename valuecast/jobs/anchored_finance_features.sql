-- Finance sums and counts over early-life windows ending at each model's prediction time.
WITH r AS (SELECT row_number() OVER (PARTITION BY client_id ORDER BY timestamp_hour) AS rn,
                  client_id, timestamp_hour FROM finance_hourly),
m AS (SELECT client_id, min(timestamp_hour) AS ftd,
             max(timestamp_hour) FILTER (WHERE rn = 2) AS std FROM r GROUP BY client_id),
h AS (SELECT DISTINCT model, anchor, offset_days FROM model_horizons),
a AS (SELECT h.model, m.client_id,
             (CASE WHEN h.anchor = 'FTD' THEN m.ftd ELSE m.std END) + to_days(h.offset_days) AS e
      FROM m, h WHERE (CASE WHEN h.anchor = 'FTD' THEN m.ftd ELSE m.std END) IS NOT NULL),
w("window", days) AS (VALUES ('1_day', 1), ('2_days', 2), ('1_week', 7), ('2_weeks', 14),
       ('1_month', 30), ('6_weeks', 42), ('2_month', 60))
SELECT a.model, w."window", a.client_id, count(*) AS rows,
       coalesce(sum(deposit_amount_eur), 0) AS deposit_sum, count(deposit_amount_eur) AS deposit_count,
       coalesce(sum(withdrawal_amount_eur), 0) AS withdrawal_sum,
       count(withdrawal_amount_eur) AS withdrawal_count
FROM a JOIN finance_hourly f ON f.client_id = a.client_id, w
WHERE f.timestamp_hour >= a.e - to_days(w.days) AND f.timestamp_hour <= a.e
GROUP BY 1, 2, 3
