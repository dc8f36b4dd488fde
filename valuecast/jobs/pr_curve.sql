-- Precision-recall points per model and distinct score, plus the start point.
WITH g AS (
  SELECT model, score, count(*) FILTER (WHERE label) AS pos,
         count(*) FILTER (WHERE NOT label) AS neg
  FROM saved_scores GROUP BY model, score),
r AS (
  SELECT model, score,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp,
         sum(pos) OVER (PARTITION BY model) AS positives
  FROM g)
SELECT model, score, tp / (tp + fp) AS precision,
       CASE WHEN positives = 0 THEN 0 ELSE tp / positives END AS recall
FROM r
UNION ALL
SELECT DISTINCT model, NULL, 1.0, 0.0 FROM saved_scores
