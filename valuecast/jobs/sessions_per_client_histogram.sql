-- Sessions per player on power-of-two bins 1 .. 2^15.
WITH b AS (SELECT range AS k FROM range(0, 15)),
n AS (SELECT count(*) AS sessions FROM client_sessions GROUP BY client_id),
x AS (SELECT CASE WHEN sessions = 32768 THEN 14
                  ELSE floor(log2(sessions))::BIGINT END AS k
      FROM n WHERE sessions >= 1 AND sessions <= 32768),
c AS (SELECT b.k, count(x.k) AS players FROM b LEFT JOIN x ON x.k = b.k GROUP BY b.k)
SELECT (2 ** k)::BIGINT AS bin_start, players,
       CASE WHEN sum(players) OVER () = 0 THEN 0
            ELSE 100.0 * players / sum(players) OVER () END AS percent
FROM c
