-- Measures of every player's days, from five sources.
WITH re AS (SELECT '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z| UTC|[+-]\d{2}:\d{2})?$' AS r),
sessions AS (
  SELECT client_id, CASE WHEN regexp_matches(trim(start_time), r) THEN try_strptime(
      regexp_extract(trim(start_time), r, 1) || ' ' || regexp_extract(trim(start_time), r, 2) || ' ' ||
      CASE WHEN regexp_extract(trim(start_time), r, 5) IN ('', 'Z', ' UTC') THEN '+00:00'
           ELSE regexp_extract(trim(start_time), r, 5) END, '%Y-%m-%d %H:%M:%S %z') END AS start_at
  FROM client_sessions, re),
rows AS (
  SELECT client_id, timestamp_hour AS moment, deposit_amount_eur AS deposits, withdrawal_amount_eur AS withdrawals,
    NULL::BIGINT AS bets, NULL::DOUBLE AS bet_stake, NULL::DOUBLE AS bet_winnings, NULL::BIGINT AS selections,
    NULL::BIGINT AS spins, NULL::DOUBLE AS casino_stake, NULL::DOUBLE AS casino_winnings, NULL::BIGINT AS sessions
  FROM finance_hourly
  UNION ALL SELECT client_id, timestamp_hour, NULL, NULL, bet_count, stake, winnings, NULL, NULL, NULL, NULL, NULL FROM sportsbook_bets
  UNION ALL SELECT client_id, timestamp_hour, NULL, NULL, NULL, NULL, NULL, 1, NULL, NULL, NULL, NULL FROM bet_selections
  UNION ALL SELECT client_id, timestamp_hour, NULL, NULL, NULL, NULL, NULL, NULL, spin_count, stake, winnings, NULL FROM casino_spins
  UNION ALL SELECT client_id, start_at, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 1 FROM sessions WHERE start_at IS NOT NULL)
SELECT client_id, moment::DATE AS day, coalesce(sum(deposits), 0) AS deposits, coalesce(sum(withdrawals), 0) AS withdrawals,
  coalesce(sum(bets), 0)::BIGINT AS bets, coalesce(sum(bet_stake), 0) AS bet_stake, coalesce(sum(bet_winnings), 0) AS bet_winnings,
  coalesce(sum(selections), 0)::BIGINT AS selections, coalesce(sum(spins), 0)::BIGINT AS spins,
  coalesce(sum(casino_stake), 0) AS casino_stake, coalesce(sum(casino_winnings), 0) AS casino_winnings,
  coalesce(sum(sessions), 0)::BIGINT AS sessions
FROM rows GROUP BY ALL
