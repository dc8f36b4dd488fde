-- Players with a second finance row, in the holdout list or in training.
WITH n AS (SELECT client_id FROM finance_hourly GROUP BY client_id HAVING count(*) >= 2),
h AS (SELECT DISTINCT client_id FROM id_lists WHERE list_name = 'holdout')
SELECT n.client_id, CASE WHEN h.client_id IS NOT NULL THEN 'holdout' ELSE 'train' END AS "group"
FROM n LEFT JOIN h ON h.client_id = n.client_id
