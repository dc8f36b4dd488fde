-- Days from registration to FTD (unit bins) and to STD (two-day bins).
WITH re AS (SELECT '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z| UTC|[+-]\d{2}:\d{2})?$' AS r),
reg AS (
  SELECT id AS client_id, CASE WHEN regexp_matches(trim(created), r) THEN try_strptime(
      regexp_extract(trim(created), r, 1) || ' ' || regexp_extract(trim(created), r, 2) || '.' ||
      rpad(regexp_extract(trim(created), r, 4), 6, '0') || ' ' ||
      CASE WHEN regexp_extract(trim(created), r, 5) IN ('', 'Z', ' UTC') THEN '+00:00'
           ELSE regexp_extract(trim(created), r, 5) END, '%Y-%m-%d %H:%M:%S.%f %z') END AS t
  FROM client_details, re),
x AS (SELECT row_number() OVER (PARTITION BY client_id ORDER BY timestamp_hour) AS rn,
             client_id, timestamp_hour FROM finance_hourly),
m AS (SELECT client_id, min(timestamp_hour) AS ftd,
             max(timestamp_hour) FILTER (WHERE rn = 2) AS std FROM x GROUP BY client_id),
g AS (SELECT floor((epoch_us(m.ftd) - epoch_us(reg.t)) / 86400000000) AS gf,
             floor((epoch_us(m.std) - epoch_us(reg.t)) / 86400000000) AS gs
      FROM m JOIN reg ON reg.client_id = m.client_id),
kf AS (SELECT CASE WHEN gf = 19 THEN 18 ELSE gf END AS k FROM g WHERE gf >= 0 AND gf <= 19),
ks AS (SELECT CASE WHEN gs = 38 THEN 18 ELSE floor(gs / 2) END AS k FROM g WHERE gs >= 0 AND gs <= 38),
b AS (SELECT range AS k FROM range(0, 19)),
c AS (SELECT 'ftd' AS milestone, b.k, b.k AS bin_start, count(kf.k) AS players FROM b LEFT JOIN kf ON kf.k = b.k GROUP BY b.k
      UNION ALL
      SELECT 'std', b.k, 2 * b.k, count(ks.k) FROM b LEFT JOIN ks ON ks.k = b.k GROUP BY b.k)
SELECT milestone, bin_start::BIGINT AS bin_start, players,
       CASE WHEN sum(players) OVER (PARTITION BY milestone) = 0 THEN 0
            ELSE 100.0 * players / sum(players) OVER (PARTITION BY milestone) END AS percent
FROM c
