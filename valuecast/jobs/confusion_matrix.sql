-- Confusion counts of stored scores at each decision threshold.
SELECT s.model, h.threshold,
       count(*) FILTER (WHERE NOT label AND NOT score > threshold) AS tn,
       count(*) FILTER (WHERE NOT label AND score > threshold) AS fp,
       count(*) FILTER (WHERE label AND NOT score > threshold) AS fn,
       count(*) FILTER (WHERE label AND score > threshold) AS tp
FROM saved_scores s JOIN (SELECT DISTINCT model, threshold FROM model_horizons) h
  ON s.model = h.model
GROUP BY s.model, h.threshold
