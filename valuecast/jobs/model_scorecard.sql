-- Rounded recall, precision and FPR per model and threshold, with positives relative to the FTD model.
WITH c AS (
  SELECT s.model, h.threshold,
         count(*) FILTER (WHERE NOT label AND NOT score > threshold) AS tn,
         count(*) FILTER (WHERE NOT label AND score > threshold) AS fp,
         count(*) FILTER (WHERE label AND NOT score > threshold) AS fn,
         count(*) FILTER (WHERE label AND score > threshold) AS tp
  FROM saved_scores s
  JOIN (SELECT DISTINCT model, threshold FROM model_horizons) h ON s.model = h.model
  GROUP BY 1, 2),
b AS (SELECT max(tp + fn) AS base FROM c WHERE model = 'ftd')
SELECT model, threshold,
       CASE WHEN threshold > 0.2 THEN 'High precision' ELSE 'High recall' END AS threshold_name,
       tp + fn AS positives, tp, fp,
       round_even(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 3) AS recall,
       round_even(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 3) AS precision,
       round_even(CASE WHEN fp + tn = 0 THEN 0 ELSE fp / (fp + tn) END, 3) AS fpr,
       CASE WHEN b.base > 0 THEN (tp + fn) / b.base END AS ftd_share
FROM c, b
