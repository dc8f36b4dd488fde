-- Rounded mean lifetime deposits of true positives per model and threshold.
WITH t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS total
           FROM finance_hourly GROUP BY client_id)
SELECT s.model, h.threshold, count(*) AS players,
       round_even(avg(t.total), 0) AS mean_deposit
FROM saved_scores s
JOIN (SELECT DISTINCT model, threshold FROM model_horizons) h ON s.model = h.model
JOIN t ON t.client_id = s.client_id
WHERE s.label AND s.score > h.threshold
GROUP BY s.model, h.threshold
