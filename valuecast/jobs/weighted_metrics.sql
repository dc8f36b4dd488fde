-- Class-size weighted precision, recall and F1 per model and threshold.
WITH c AS (
  SELECT s.model, h.threshold,
         count(*) FILTER (WHERE NOT label AND NOT score > threshold) AS tn,
         count(*) FILTER (WHERE NOT label AND score > threshold) AS fp,
         count(*) FILTER (WHERE label AND NOT score > threshold) AS fn,
         count(*) FILTER (WHERE label AND score > threshold) AS tp
  FROM saved_scores s
  JOIN (SELECT DISTINCT model, threshold FROM model_horizons) h ON s.model = h.model
  GROUP BY 1, 2),
p AS (SELECT *, tp + fn AS pos, tn + fp AS neg,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
                CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0 FROM p)
SELECT model, threshold,
       (p1 * pos + p0 * neg) / (pos + neg) AS weighted_precision,
       (r1 * pos + r0 * neg) / (pos + neg) AS weighted_recall,
       (f1 * pos + f0 * neg) / (pos + neg) AS weighted_f1
FROM f
