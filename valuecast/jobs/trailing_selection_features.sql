-- Bet-selection stakes and odds per calendar window.
WITH w("window", secs) AS (VALUES ('3_hours', 10800), ('12_hours', 43200),
       ('1_day', 86400), ('2_days', 172800), ('1_week', 604800),
       ('1_month', 2592000), ('2_month', 5184000))
SELECT w."window", s.client_id, count(*) AS rows,
       coalesce(sum(stake), 0) AS stake_sum, count(stake) AS stake_count,
       coalesce(sum(odds), 0) AS odds_sum, count(odds) AS odds_count
FROM bet_selections s, w
WHERE s.timestamp_hour >= TIMESTAMPTZ '2023-06-01 00:00:00+00' - to_seconds(w.secs)
  AND s.timestamp_hour < TIMESTAMPTZ '2023-06-01 00:00:00+00'
GROUP BY w."window", s.client_id
