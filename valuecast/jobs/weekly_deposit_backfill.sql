-- Registered players' deposit features at every weekly cutoff 2020-01-01 .. 2023-06-01.
WITH c AS (SELECT unnest(generate_series(TIMESTAMPTZ '2020-01-01 00:00:00+00',
                                         TIMESTAMPTZ '2023-06-01 00:00:00+00',
                                         INTERVAL 7 DAY)) AS cutoff),
w("window", secs) AS (VALUES ('3_hours', 10800), ('12_hours', 43200),
       ('1_day', 86400), ('2_days', 172800), ('1_week', 604800),
       ('1_month', 2592000), ('2_month', 5184000)),
f AS (SELECT * FROM finance_hourly WHERE client_id IN (SELECT id FROM client_details))
SELECT c.cutoff, w."window", f.client_id, count(*) AS rows,
       coalesce(sum(deposit_amount_eur), 0) AS deposit_sum, count(deposit_amount_eur) AS deposit_count,
       coalesce(sum(withdrawal_amount_eur), 0) AS withdrawal_sum,
       count(withdrawal_amount_eur) AS withdrawal_count
FROM f JOIN c ON f.timestamp_hour < c.cutoff
            AND f.timestamp_hour >= c.cutoff - INTERVAL 60 DAY, w
WHERE f.timestamp_hour >= c.cutoff - to_seconds(w.secs)
GROUP BY 1, 2, 3
