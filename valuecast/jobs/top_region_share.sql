-- The five most common regions as shares of those five.
WITH c AS (SELECT region, count(*) AS players FROM client_details
           WHERE region IS NOT NULL GROUP BY region),
k AS (SELECT region, players, row_number() OVER (ORDER BY players DESC, region ASC) AS rank
      FROM c)
SELECT rank, region, players, 100.0 * players / sum(players) OVER () AS percent
FROM k WHERE rank <= 5
