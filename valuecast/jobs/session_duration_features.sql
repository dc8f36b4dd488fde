-- Sessions by kind and their durations, in the calendar windows before 2023-06-01.
WITH re AS (SELECT '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z| UTC|[+-]\d{2}:\d{2})?$' AS r),
texts AS (SELECT id, client_id, unnest([trim(start_time), trim(end_time)]) AS t, unnest(['start', 'end']) AS side FROM client_sessions),
times AS (
  SELECT id, client_id, side, CASE WHEN regexp_matches(t, r) THEN try_strptime(
      regexp_extract(t, r, 1) || ' ' || regexp_extract(t, r, 2) || '.' || rpad(regexp_extract(t, r, 4), 6, '0') || ' ' ||
      CASE WHEN regexp_extract(t, r, 5) IN ('', 'Z', ' UTC') THEN '+00:00' ELSE regexp_extract(t, r, 5) END, '%Y-%m-%d %H:%M:%S.%f %z') END AS moment
  FROM texts, re),
sessions AS (SELECT id, client_id, max(moment) FILTER (WHERE side = 'start') AS start_at, max(moment) FILTER (WHERE side = 'end') AS end_at FROM times GROUP BY ALL),
windows(name, length) AS (VALUES ('3_hours', INTERVAL 3 HOUR), ('12_hours', INTERVAL 12 HOUR), ('1_day', INTERVAL 1 DAY),
  ('2_days', INTERVAL 2 DAY), ('1_week', INTERVAL 7 DAY), ('1_month', INTERVAL 30 DAY), ('2_month', INTERVAL 60 DAY)),
kinds AS (
  SELECT name AS "window", client_id, floor((epoch_us(end_at) - epoch_us(start_at)) / 1000000) AS seconds,
    CASE WHEN end_at IS NULL OR end_at >= TIMESTAMPTZ '2023-06-01 00:00:00+00' THEN 'open' WHEN end_at < start_at THEN 'reversed' ELSE 'timed' END AS kind
  FROM sessions, windows
  WHERE start_at >= TIMESTAMPTZ '2023-06-01 00:00:00+00' - length AND start_at < TIMESTAMPTZ '2023-06-01 00:00:00+00')
SELECT "window", client_id, count(*) AS sessions, count(*) FILTER (WHERE kind = 'open') AS open_sessions,
  count(*) FILTER (WHERE kind = 'reversed') AS reversed_sessions, coalesce(sum(seconds) FILTER (WHERE kind = 'timed'), 0)::BIGINT AS total_seconds,
  avg(seconds) FILTER (WHERE kind = 'timed') AS mean_seconds
FROM kinds GROUP BY "window", client_id
