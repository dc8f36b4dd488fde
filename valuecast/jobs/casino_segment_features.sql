-- Casino stake, winnings and spins per segment and calendar window.
WITH w("window", secs) AS (VALUES ('3_hours', 10800), ('12_hours', 43200),
       ('1_day', 86400), ('2_days', 172800), ('1_week', 604800),
       ('1_month', 2592000), ('2_month', 5184000)),
     seg AS (
       SELECT 'is_bonus_true' AS segment, * FROM casino_spins WHERE is_bonus
       UNION ALL SELECT 'is_bonus_false', * FROM casino_spins WHERE NOT is_bonus
       UNION ALL SELECT 'is_rake_transaction_true', * FROM casino_spins
                 WHERE is_rake_transaction
       UNION ALL SELECT 'is_rake_transaction_false', * FROM casino_spins
                 WHERE NOT is_rake_transaction)
SELECT segment, w."window", client_id, count(*) AS rows,
       coalesce(sum(stake), 0) AS stake_sum, count(stake) AS stake_count,
       coalesce(sum(winnings), 0) AS winnings_sum,
       count(winnings) AS winnings_count,
       coalesce(sum(spin_count), 0) AS spins_sum
FROM seg, w
WHERE timestamp_hour >= TIMESTAMPTZ '2023-06-01 00:00:00+00' - to_seconds(w.secs)
  AND timestamp_hour < TIMESTAMPTZ '2023-06-01 00:00:00+00'
GROUP BY segment, w."window", client_id
