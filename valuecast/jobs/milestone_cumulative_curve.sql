-- Cumulative registrations, FTDs and STDs by month with running and remaining shares.
WITH re AS (SELECT '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z| UTC|[+-]\d{2}:\d{2})?$' AS r),
reg AS (
  SELECT CASE WHEN regexp_matches(trim(created), r) THEN try_strptime(
      regexp_extract(trim(created), r, 1) || ' ' || regexp_extract(trim(created), r, 2) || '.' ||
      rpad(regexp_extract(trim(created), r, 4), 6, '0') || ' ' ||
      CASE WHEN regexp_extract(trim(created), r, 5) IN ('', 'Z', ' UTC') THEN '+00:00'
           ELSE regexp_extract(trim(created), r, 5) END, '%Y-%m-%d %H:%M:%S.%f %z') END AS t
  FROM client_details, re),
x AS (SELECT row_number() OVER (PARTITION BY client_id ORDER BY timestamp_hour) AS rn,
             client_id, timestamp_hour FROM finance_hourly),
m AS (SELECT client_id, min(timestamp_hour) AS ftd,
             max(timestamp_hour) FILTER (WHERE rn = 2) AS std FROM x GROUP BY client_id),
k AS (SELECT 'registration' AS kind, t FROM reg
      UNION ALL SELECT 'ftd', ftd FROM m UNION ALL SELECT 'std', std FROM m),
c AS (SELECT kind, strftime(t AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS players
      FROM k WHERE t IS NOT NULL GROUP BY 1, 2)
SELECT kind, month, players,
       sum(players) OVER (PARTITION BY kind ORDER BY month) AS running,
       sum(players) OVER (PARTITION BY kind ORDER BY month) / sum(players) OVER (PARTITION BY kind) AS share,
       1 - sum(players) OVER (PARTITION BY kind ORDER BY month) / sum(players) OVER (PARTITION BY kind) AS remaining,
       (count(*) OVER (PARTITION BY kind ORDER BY month DESC) - 1)::BIGINT AS months_before_last
FROM c
