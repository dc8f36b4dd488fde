-- Deposits from each five-percentile band of players by lifetime deposits.
-- Edges interpolate linearly between the values at ranks floor and ceil of
-- q * (n - 1), evaluated from the nearer end.  Totals are exact decimal sums,
-- since many edges are themselves totals.
WITH t AS (SELECT client_id,
                  coalesce(sum(deposit_amount_eur::DECIMAL(28, 9))::DOUBLE, 0) AS total
           FROM finance_hourly GROUP BY client_id),
s AS (SELECT total, row_number() OVER (ORDER BY total) - 1 AS rk FROM t),
n AS (SELECT count(*) AS n FROM t),
q AS (SELECT range AS i, range / 20 AS q FROM range(0, 21)),
p AS (SELECT i, q * (n - 1) AS pos, floor(q * (n - 1))::BIGINT AS lo,
             ceil(q * (n - 1))::BIGINT AS hi FROM q, n),
v AS (SELECT p.i, p.pos - p.lo AS f, a.total AS va, b.total AS vb
      FROM p JOIN s a ON a.rk = p.lo JOIN s b ON b.rk = p.hi),
e AS (SELECT list(CASE WHEN f >= 0.5 THEN vb - (vb - va) * (1 - f)
                       ELSE va + (vb - va) * f END ORDER BY i) AS edges FROM v),
b AS (SELECT t.total, len(list_filter(e.edges, lambda x: x < t.total)) AS band FROM t, e),
k AS (SELECT range + 1 AS band FROM range(0, 20))
SELECT k.band, ((k.band - 1) * 5)::VARCHAR || '-' || (k.band * 5)::VARCHAR || 'th' AS label,
       count(b.total) AS players, coalesce(sum(b.total), 0) AS deposit_total
FROM k LEFT JOIN b ON b.band = k.band GROUP BY k.band
