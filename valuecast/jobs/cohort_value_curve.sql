-- Deposits and activity of players by the month of their first row, for every month since.
WITH firsts AS (SELECT client_id, date_trunc('month', min(timestamp_hour)) AS started FROM finance_hourly GROUP BY client_id),
sizes AS (SELECT started, count(*) AS players FROM firsts GROUP BY started),
active AS (
  SELECT started, date_diff('month', started, date_trunc('month', timestamp_hour)) AS month_no,
    count(DISTINCT client_id) AS active_players, coalesce(sum(deposit_amount_eur), 0) AS deposit_total
  FROM finance_hourly JOIN firsts USING (client_id) GROUP BY ALL),
months AS (
  SELECT started, players, unnest(range(0, 1 + date_diff('month', started, (SELECT max(timestamp_hour) FROM finance_hourly)))) AS month_no
  FROM sizes),
filled AS (
  SELECT started, month_no, players, coalesce(active_players, 0) AS active_players, coalesce(deposit_total, 0) AS deposit_total
  FROM months LEFT JOIN active USING (started, month_no))
SELECT strftime(started, '%Y-%m') AS cohort, month_no, players, active_players, deposit_total,
  sum(deposit_total) OVER w AS cumulative_deposit, sum(deposit_total) OVER w / players AS deposit_per_player
FROM filled WINDOW w AS (PARTITION BY started ORDER BY month_no)
