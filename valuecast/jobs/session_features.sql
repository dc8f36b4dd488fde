-- Sessions, tokens, distinct values and modes of session categories per calendar window.
WITH re AS (SELECT '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z| UTC|[+-]\d{2}:\d{2})?$' AS r),
s AS (
  SELECT client_id, token, device_id, product, login_type, logout_source,
    CASE WHEN regexp_matches(trim(start_time), r) THEN try_strptime(
      regexp_extract(trim(start_time), r, 1) || ' ' || regexp_extract(trim(start_time), r, 2) || '.' ||
      rpad(regexp_extract(trim(start_time), r, 4), 6, '0') || ' ' ||
      CASE WHEN regexp_extract(trim(start_time), r, 5) IN ('', 'Z', ' UTC') THEN '+00:00'
           ELSE regexp_extract(trim(start_time), r, 5) END, '%Y-%m-%d %H:%M:%S.%f %z') END AS t
  FROM client_sessions, re),
w("window", secs) AS (VALUES ('3_hours', 10800), ('12_hours', 43200),
       ('1_day', 86400), ('2_days', 172800), ('1_week', 604800),
       ('1_month', 2592000), ('2_month', 5184000)),
x AS (SELECT w."window", s.* FROM s, w
      WHERE s.t >= TIMESTAMPTZ '2023-06-01 00:00:00+00' - to_seconds(w.secs)
        AND s.t < TIMESTAMPTZ '2023-06-01 00:00:00+00'),
v AS (SELECT "window", client_id, 'device_id' AS a, device_id AS val FROM x
      UNION ALL SELECT "window", client_id, 'product', product FROM x
      UNION ALL SELECT "window", client_id, 'login_type', login_type FROM x
      UNION ALL SELECT "window", client_id, 'logout_source', logout_source FROM x),
vc AS (SELECT "window", client_id, a, val, count(*) AS n FROM v WHERE val IS NOT NULL GROUP BY 1, 2, 3, 4),
md AS (SELECT "window", client_id, a, count(*) AS d,
              arg_min(val, (-n, val)) AS mode FROM vc GROUP BY 1, 2, 3),
base AS (SELECT "window", client_id, count(*) AS sessions, count(token) AS tokens
         FROM x GROUP BY 1, 2)
SELECT b."window", b.client_id, b.sessions, b.tokens,
       coalesce(max(d) FILTER (WHERE a = 'device_id'), 0) AS distinct_device_id,
       max(mode) FILTER (WHERE a = 'device_id') AS mode_device_id,
       coalesce(max(d) FILTER (WHERE a = 'product'), 0) AS distinct_product,
       max(mode) FILTER (WHERE a = 'product') AS mode_product,
       coalesce(max(d) FILTER (WHERE a = 'login_type'), 0) AS distinct_login_type,
       max(mode) FILTER (WHERE a = 'login_type') AS mode_login_type,
       coalesce(max(d) FILTER (WHERE a = 'logout_source'), 0) AS distinct_logout_source,
       max(mode) FILTER (WHERE a = 'logout_source') AS mode_logout_source
FROM base b LEFT JOIN md ON md."window" = b."window" AND md.client_id = b.client_id
GROUP BY b."window", b.client_id, b.sessions, b.tokens
