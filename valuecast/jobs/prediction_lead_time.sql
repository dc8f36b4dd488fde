-- Weeks from prediction time to first threshold crossing for true positives: count, mean, median.
WITH t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS total
           FROM finance_hourly GROUP BY client_id),
q AS (SELECT quantile_cont(total, 0.95) AS threshold FROM t),
r AS (SELECT client_id, timestamp_hour,
             sum(coalesce(deposit_amount_eur, 0)) OVER (
               PARTITION BY client_id ORDER BY timestamp_hour
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM finance_hourly),
c AS (SELECT client_id, min(timestamp_hour) FILTER (WHERE running > q.threshold) AS crossed_at
      FROM r, q GROUP BY client_id),
x AS (SELECT row_number() OVER (PARTITION BY client_id ORDER BY timestamp_hour) AS rn,
             client_id, timestamp_hour FROM finance_hourly),
m AS (SELECT client_id, min(timestamp_hour) AS ftd,
             max(timestamp_hour) FILTER (WHERE rn = 2) AS std FROM x GROUP BY client_id),
h AS (SELECT DISTINCT model, anchor, offset_days FROM model_horizons),
a AS (SELECT h.model, m.client_id,
             (CASE WHEN h.anchor = 'FTD' THEN m.ftd ELSE m.std END) + to_days(h.offset_days) AS p
      FROM m, h WHERE (CASE WHEN h.anchor = 'FTD' THEN m.ftd ELSE m.std END) IS NOT NULL),
tp AS (SELECT s.model, th.threshold, s.client_id
       FROM saved_scores s JOIN (SELECT DISTINCT model, threshold FROM model_horizons) th
         ON th.model = s.model
       WHERE s.label AND s.score > th.threshold),
wk AS (SELECT tp.model, tp.threshold,
              floor((epoch_us(c.crossed_at) - epoch_us(a.p)) / 86400000000) / 7.0 AS weeks
       FROM tp JOIN a ON a.model = tp.model AND a.client_id = tp.client_id
       JOIN c ON c.client_id = tp.client_id WHERE c.crossed_at IS NOT NULL)
SELECT model, threshold, count(*) AS players, avg(weeks) AS mean_weeks,
       quantile_cont(weeks, 0.5) AS median_weeks
FROM wk WHERE weeks > 0 GROUP BY model, threshold
