-- Flagged predictions of stored scores at each model's two thresholds.
SELECT s.model, h.threshold, s.client_id,
       CASE WHEN h.threshold > 0.2 THEN 'High precision' ELSE 'High recall' END AS threshold_name,
       s.score > h.threshold AS flagged
FROM saved_scores s
JOIN (SELECT DISTINCT model, threshold FROM model_horizons) h ON s.model = h.model
