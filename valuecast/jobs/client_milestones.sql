-- FTD, STD, registration time and whole days between per finance player.
WITH r AS (SELECT row_number() OVER (PARTITION BY client_id ORDER BY timestamp_hour) AS rn,
                  client_id, timestamp_hour FROM finance_hourly),
m AS (SELECT client_id, min(timestamp_hour) AS ftd,
             max(timestamp_hour) FILTER (WHERE rn = 2) AS std FROM r GROUP BY client_id),
re AS (SELECT '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z| UTC|[+-]\d{2}:\d{2})?$' AS r),
d AS (
  SELECT id AS client_id,
    CASE WHEN regexp_matches(trim(created), r) THEN try_strptime(
      regexp_extract(trim(created), r, 1) || ' ' || regexp_extract(trim(created), r, 2) || '.' ||
      rpad(regexp_extract(trim(created), r, 4), 6, '0') || ' ' ||
      CASE WHEN regexp_extract(trim(created), r, 5) IN ('', 'Z', ' UTC') THEN '+00:00'
           ELSE regexp_extract(trim(created), r, 5) END, '%Y-%m-%d %H:%M:%S.%f %z') END AS registered
  FROM client_details, re)
SELECT m.client_id, ftd, std, registered,
       floor((epoch_us(ftd) - epoch_us(registered)) / 86400000000)::BIGINT AS days_to_ftd,
       floor((epoch_us(std) - epoch_us(registered)) / 86400000000)::BIGINT AS days_to_std
FROM m LEFT JOIN d ON d.client_id = m.client_id
