-- Sportsbook stakes, winnings, bet counts and live share per window.
WITH w("window", secs) AS (VALUES ('3_hours', 10800), ('12_hours', 43200),
       ('1_day', 86400), ('2_days', 172800), ('1_week', 604800),
       ('1_month', 2592000), ('2_month', 5184000))
SELECT w."window", b.client_id, count(*) AS rows,
       coalesce(sum(stake), 0) AS stake_sum, count(stake) AS stake_count,
       coalesce(sum(winnings), 0) AS winnings_sum,
       count(winnings) AS winnings_count,
       coalesce(sum(bet_count), 0) AS bet_count_sum,
       count(*) FILTER (WHERE is_live) AS live_sum,
       avg(is_live::INT) AS live_mean
FROM sportsbook_bets b, w
WHERE b.timestamp_hour >= TIMESTAMPTZ '2023-06-01 00:00:00+00' - to_seconds(w.secs)
  AND b.timestamp_hour < TIMESTAMPTZ '2023-06-01 00:00:00+00'
GROUP BY w."window", b.client_id
