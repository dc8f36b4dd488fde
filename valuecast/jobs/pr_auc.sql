-- Trapezoid area under each model's precision-recall curve.
WITH g AS (
  SELECT model, score, count(*) FILTER (WHERE label) AS pos,
         count(*) FILTER (WHERE NOT label) AS neg
  FROM saved_scores GROUP BY model, score),
r AS (
  SELECT model, score, pos, neg,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp,
         sum(pos) OVER (PARTITION BY model) AS positives,
         sum(pos + neg) OVER (PARTITION BY model) AS players
  FROM g),
p AS (
  SELECT model, positives, players,
         CASE WHEN positives = 0 THEN 0 ELSE tp / positives END AS rec,
         CASE WHEN positives = 0 THEN 0 ELSE (tp - pos) / positives END AS rec0,
         tp / (tp + fp) AS prec,
         CASE WHEN tp - pos + fp - neg = 0 THEN 1
              ELSE (tp - pos) / (tp - pos + fp - neg) END AS prec0
  FROM r)
SELECT model, any_value(positives)::BIGINT AS positives,
       any_value(players)::BIGINT AS players,
       sum((rec - rec0) * (prec + prec0) / 2) AS pr_auc
FROM p GROUP BY model
