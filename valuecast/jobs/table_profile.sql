-- Row count and, per column, position, type and non-NULL values of every table.
WITH p AS (
SELECT 'client_details' AS table_name, u.name AS "column", c.ordinal_position::BIGINT AS position,
       c.data_type AS dt, r.n AS rows, u.value AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM client_details) ON COLUMNS(*) INTO NAME name VALUE value) u
JOIN information_schema.columns c ON c.table_name = 'client_details' AND c.column_name = u.name,
     (SELECT count(*) AS n FROM client_details) r
UNION ALL
SELECT 'finance_hourly' AS table_name, u.name AS "column", c.ordinal_position::BIGINT AS position,
       c.data_type AS dt, r.n AS rows, u.value AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM finance_hourly) ON COLUMNS(*) INTO NAME name VALUE value) u
JOIN information_schema.columns c ON c.table_name = 'finance_hourly' AND c.column_name = u.name,
     (SELECT count(*) AS n FROM finance_hourly) r
UNION ALL
SELECT 'sportsbook_bets' AS table_name, u.name AS "column", c.ordinal_position::BIGINT AS position,
       c.data_type AS dt, r.n AS rows, u.value AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM sportsbook_bets) ON COLUMNS(*) INTO NAME name VALUE value) u
JOIN information_schema.columns c ON c.table_name = 'sportsbook_bets' AND c.column_name = u.name,
     (SELECT count(*) AS n FROM sportsbook_bets) r
UNION ALL
SELECT 'bet_selections' AS table_name, u.name AS "column", c.ordinal_position::BIGINT AS position,
       c.data_type AS dt, r.n AS rows, u.value AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM bet_selections) ON COLUMNS(*) INTO NAME name VALUE value) u
JOIN information_schema.columns c ON c.table_name = 'bet_selections' AND c.column_name = u.name,
     (SELECT count(*) AS n FROM bet_selections) r
UNION ALL
SELECT 'casino_spins' AS table_name, u.name AS "column", c.ordinal_position::BIGINT AS position,
       c.data_type AS dt, r.n AS rows, u.value AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM casino_spins) ON COLUMNS(*) INTO NAME name VALUE value) u
JOIN information_schema.columns c ON c.table_name = 'casino_spins' AND c.column_name = u.name,
     (SELECT count(*) AS n FROM casino_spins) r
UNION ALL
SELECT 'client_sessions' AS table_name, u.name AS "column", c.ordinal_position::BIGINT AS position,
       c.data_type AS dt, r.n AS rows, u.value AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM client_sessions) ON COLUMNS(*) INTO NAME name VALUE value) u
JOIN information_schema.columns c ON c.table_name = 'client_sessions' AND c.column_name = u.name,
     (SELECT count(*) AS n FROM client_sessions) r
UNION ALL
SELECT 'client_kpi' AS table_name, u.name AS "column", c.ordinal_position::BIGINT AS position,
       c.data_type AS dt, r.n AS rows, u.value AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM client_kpi) ON COLUMNS(*) INTO NAME name VALUE value) u
JOIN information_schema.columns c ON c.table_name = 'client_kpi' AND c.column_name = u.name,
     (SELECT count(*) AS n FROM client_kpi) r
UNION ALL
SELECT 'horizon_bonus' AS table_name, u.name AS "column", c.ordinal_position::BIGINT AS position,
       c.data_type AS dt, r.n AS rows, u.value AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM horizon_bonus) ON COLUMNS(*) INTO NAME name VALUE value) u
JOIN information_schema.columns c ON c.table_name = 'horizon_bonus' AND c.column_name = u.name,
     (SELECT count(*) AS n FROM horizon_bonus) r
UNION ALL
SELECT 'id_lists' AS table_name, u.name AS "column", c.ordinal_position::BIGINT AS position,
       c.data_type AS dt, r.n AS rows, u.value AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM id_lists) ON COLUMNS(*) INTO NAME name VALUE value) u
JOIN information_schema.columns c ON c.table_name = 'id_lists' AND c.column_name = u.name,
     (SELECT count(*) AS n FROM id_lists) r
UNION ALL
SELECT 'saved_scores' AS table_name, u.name AS "column", c.ordinal_position::BIGINT AS position,
       c.data_type AS dt, r.n AS rows, u.value AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM saved_scores) ON COLUMNS(*) INTO NAME name VALUE value) u
JOIN information_schema.columns c ON c.table_name = 'saved_scores' AND c.column_name = u.name,
     (SELECT count(*) AS n FROM saved_scores) r
UNION ALL
SELECT 'model_horizons' AS table_name, u.name AS "column", c.ordinal_position::BIGINT AS position,
       c.data_type AS dt, r.n AS rows, u.value AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM model_horizons) ON COLUMNS(*) INTO NAME name VALUE value) u
JOIN information_schema.columns c ON c.table_name = 'model_horizons' AND c.column_name = u.name,
     (SELECT count(*) AS n FROM model_horizons) r
UNION ALL
SELECT 'feed_lines' AS table_name, u.name AS "column", c.ordinal_position::BIGINT AS position,
       c.data_type AS dt, r.n AS rows, u.value AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM feed_lines) ON COLUMNS(*) INTO NAME name VALUE value) u
JOIN information_schema.columns c ON c.table_name = 'feed_lines' AND c.column_name = u.name,
     (SELECT count(*) AS n FROM feed_lines) r
)
SELECT table_name, "column", position,
       CASE dt WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
               ELSE lower(dt) END AS data_type, rows, non_null
FROM p
