-- Session start and end text read as UTC times, with whole seconds between.
WITH p AS (
  SELECT id, trim(start_time) AS s, trim(end_time) AS e FROM client_sessions),
re AS (SELECT '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z| UTC|[+-]\d{2}:\d{2})?$' AS r),
t AS (
  SELECT id,
    CASE WHEN regexp_matches(s, r) THEN try_strptime(
      regexp_extract(s, r, 1) || ' ' || regexp_extract(s, r, 2) || '.' ||
      rpad(regexp_extract(s, r, 4), 6, '0') || ' ' ||
      CASE WHEN regexp_extract(s, r, 5) IN ('', 'Z', ' UTC') THEN '+00:00'
           ELSE regexp_extract(s, r, 5) END, '%Y-%m-%d %H:%M:%S.%f %z') END AS start_at,
    CASE WHEN regexp_matches(e, r) THEN try_strptime(
      regexp_extract(e, r, 1) || ' ' || regexp_extract(e, r, 2) || '.' ||
      rpad(regexp_extract(e, r, 4), 6, '0') || ' ' ||
      CASE WHEN regexp_extract(e, r, 5) IN ('', 'Z', ' UTC') THEN '+00:00'
           ELSE regexp_extract(e, r, 5) END, '%Y-%m-%d %H:%M:%S.%f %z') END AS end_at
  FROM p, re)
SELECT id, start_at, end_at,
       floor((epoch_us(end_at) - epoch_us(start_at)) / 1000000)::BIGINT AS duration_seconds
FROM t
