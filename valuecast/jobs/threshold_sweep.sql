-- Precision, recall and FPR at thresholds 0.00 .. 0.99 per model.
WITH k AS (SELECT range AS k FROM range(0, 100)),
c AS (
  SELECT model, k, k / 100.0 AS threshold,
         count(*) FILTER (WHERE label AND score > k / 100.0) AS tp,
         count(*) FILTER (WHERE NOT label AND score > k / 100.0) AS fp,
         count(*) FILTER (WHERE label AND NOT score > k / 100.0) AS fn,
         count(*) FILTER (WHERE NOT label AND NOT score > k / 100.0) AS tn
  FROM saved_scores, k GROUP BY model, k)
SELECT model, k, threshold, tp, fp,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN fp + tn = 0 THEN 0 ELSE fp / (fp + tn) END AS fpr
FROM c
