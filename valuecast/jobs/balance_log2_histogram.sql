-- Balances of 2022-01-01 on power-of-two bins.
WITH d AS (SELECT balance FROM client_kpi
           WHERE date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
             AND date < TIMESTAMPTZ '2022-01-02 00:00:00+00'),
x AS (SELECT CASE WHEN balance = 524288 THEN 18 ELSE floor(log2(balance))::BIGINT END AS k
      FROM d WHERE balance >= 1 AND balance <= 524288),
b AS (SELECT range AS k FROM range(0, 19)),
c AS (SELECT b.k, count(x.k) AS rows_in_bin FROM b LEFT JOIN x ON x.k = b.k GROUP BY b.k)
SELECT 2.0 ** k AS bin_start, rows_in_bin,
       CASE WHEN sum(rows_in_bin) OVER () = 0 THEN 0
            ELSE 100.0 * rows_in_bin / sum(rows_in_bin) OVER () END AS percent
FROM c
