-- Share of each player table's ids present in every other player table.
WITH ids AS (
  SELECT DISTINCT 'finance_hourly' AS t, client_id AS k FROM finance_hourly
  UNION ALL SELECT DISTINCT 'sportsbook_bets', client_id FROM sportsbook_bets
  UNION ALL SELECT DISTINCT 'bet_selections', client_id FROM bet_selections
  UNION ALL SELECT DISTINCT 'casino_spins', client_id FROM casino_spins
  UNION ALL SELECT DISTINCT 'client_sessions', client_id FROM client_sessions
  UNION ALL SELECT DISTINCT 'client_kpi', client_id FROM client_kpi
  UNION ALL SELECT DISTINCT 'client_details', id FROM client_details),
names AS (SELECT DISTINCT t FROM ids),
a AS (SELECT t, count(*) AS n FROM ids GROUP BY t),
s AS (SELECT x.t AS ta, y.t AS tb, count(*) AS shared
      FROM ids x JOIN ids y ON x.k = y.k AND x.t <> y.t GROUP BY 1, 2)
SELECT n1.t AS table_a, n2.t AS table_b, a.n AS a_players,
       coalesce(s.shared, 0) AS shared,
       CASE WHEN a.n = 0 THEN 0 ELSE 100.0 * coalesce(s.shared, 0) / a.n END AS percent
FROM names n1 JOIN names n2 ON n1.t <> n2.t
JOIN a ON a.t = n1.t
LEFT JOIN s ON s.ta = n1.t AND s.tb = n2.t
