-- Accuracy, precision, recall, FPR and F1 at each decision threshold.
WITH c AS (
  SELECT s.model, h.threshold,
         count(*) FILTER (WHERE NOT label AND NOT score > threshold) AS tn,
         count(*) FILTER (WHERE NOT label AND score > threshold) AS fp,
         count(*) FILTER (WHERE label AND NOT score > threshold) AS fn,
         count(*) FILTER (WHERE label AND score > threshold) AS tp
  FROM saved_scores s
  JOIN (SELECT DISTINCT model, threshold FROM model_horizons) h ON s.model = h.model
  GROUP BY s.model, h.threshold),
m AS (
  SELECT model, threshold,
         CASE WHEN tp + tn + fp + fn = 0 THEN 0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN fp + tn = 0 THEN 0 ELSE fp / (fp + tn) END AS fpr
  FROM c)
SELECT model, threshold, accuracy, precision, recall, fpr,
       CASE WHEN precision + recall = 0 THEN 0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
