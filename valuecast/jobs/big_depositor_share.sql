-- Share of finance players with lifetime deposits above 1000.
WITH t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS total
           FROM finance_hourly GROUP BY client_id)
SELECT count(*) AS players, count(*) FILTER (WHERE total > 1000) AS labelled,
       (count(*) FILTER (WHERE total > 1000))::DOUBLE / count(*) AS share
FROM t
