-- Registered players with attributes, lifetime deposits, milestones and the high-value label.
WITH t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS total
           FROM finance_hourly GROUP BY client_id),
q AS (SELECT quantile_cont(total, 0.95) AS threshold FROM t),
r AS (SELECT row_number() OVER (PARTITION BY client_id ORDER BY timestamp_hour) AS rn,
             client_id, timestamp_hour FROM finance_hourly),
m AS (SELECT client_id, min(timestamp_hour) AS ftd,
             max(timestamp_hour) FILTER (WHERE rn = 2) AS std FROM r GROUP BY client_id)
SELECT d.id AS client_id, d.client_gender, d.language, d.region,
       t.total AS total_deposit, m.ftd, m.std,
       coalesce(t.total > q.threshold, false) AS high_value
FROM client_details d LEFT JOIN t ON t.client_id = d.id
LEFT JOIN m ON m.client_id = d.id, q
