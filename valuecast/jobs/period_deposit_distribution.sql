-- Monthly players and their monthly deposits on power-of-two bins.
WITH p AS (SELECT strftime(timestamp_hour AT TIME ZONE 'UTC', '%Y-%m') AS period, client_id,
                  coalesce(sum(deposit_amount_eur), 0) AS amount
           FROM finance_hourly GROUP BY 1, 2),
pp AS (SELECT period, count(*) AS period_players FROM p GROUP BY period),
x AS (SELECT period, CASE WHEN amount = 524288 THEN 18 ELSE floor(log2(amount))::BIGINT END AS k
      FROM p WHERE amount >= 1 AND amount <= 524288),
b AS (SELECT pp.period, r.range AS k FROM pp, range(0, 19) r),
c AS (SELECT b.period, b.k, count(x.k) AS players FROM b
      LEFT JOIN x ON x.period = b.period AND x.k = b.k GROUP BY 1, 2)
SELECT c.period, 2.0 ** c.k AS bin_start, c.players,
       CASE WHEN sum(c.players) OVER (PARTITION BY c.period) = 0 THEN 0
            ELSE 100.0 * c.players / sum(c.players) OVER (PARTITION BY c.period) END AS percent,
       pp.period_players
FROM c JOIN pp ON pp.period = c.period
