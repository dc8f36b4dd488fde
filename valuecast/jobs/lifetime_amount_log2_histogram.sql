-- Lifetime deposit and withdrawal totals on power-of-two bins 1 .. 2^19.
WITH t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS deposit,
                  coalesce(sum(withdrawal_amount_eur), 0) AS withdrawal
           FROM finance_hourly GROUP BY client_id),
l AS (SELECT 'deposit' AS measure, deposit AS amount FROM t
      UNION ALL SELECT 'withdrawal', withdrawal FROM t),
x AS (SELECT measure, CASE WHEN amount = 524288 THEN 18
                           ELSE floor(log2(amount))::BIGINT END AS k
      FROM l WHERE amount >= 1 AND amount <= 524288),
b AS (SELECT m.measure, r.range AS k FROM (VALUES ('deposit'), ('withdrawal')) m(measure), range(0, 19) r),
c AS (SELECT b.measure, b.k, count(x.k) AS players FROM b
      LEFT JOIN x ON x.k = b.k AND x.measure = b.measure GROUP BY 1, 2)
SELECT measure, (2.0 ** k) AS bin_start, players,
       CASE WHEN sum(players) OVER (PARTITION BY measure) = 0 THEN 0
            ELSE 100.0 * players / sum(players) OVER (PARTITION BY measure) END AS percent
FROM c
