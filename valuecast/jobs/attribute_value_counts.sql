-- Registered players per stored value of four attributes.
SELECT 'client_gender' AS attribute, client_gender AS value, count(*) AS players
FROM client_details WHERE client_gender IS NOT NULL GROUP BY client_gender
UNION ALL SELECT 'language', language, count(*) FROM client_details
WHERE language IS NOT NULL GROUP BY language
UNION ALL SELECT 'status_name', status_name, count(*) FROM client_details
WHERE status_name IS NOT NULL GROUP BY status_name
UNION ALL SELECT 'region', region, count(*) FROM client_details
WHERE region IS NOT NULL GROUP BY region
