-- Ages in five-year bins 0 .. 95, the last bin closed.
WITH b AS (SELECT range AS k FROM range(0, 19)),
a AS (SELECT CASE WHEN age = 95 THEN 18 ELSE floor(age / 5)::BIGINT END AS k
      FROM client_details WHERE age >= 0 AND age <= 95),
c AS (SELECT b.k, count(a.k) AS players FROM b LEFT JOIN a ON a.k = b.k GROUP BY b.k)
SELECT 5.0 * k AS bin_start, players,
       CASE WHEN sum(players) OVER () = 0 THEN 0
            ELSE 100.0 * players / sum(players) OVER () END AS percent
FROM c
