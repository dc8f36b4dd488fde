-- High-value labels of STD + 4 weeks players, without positives already above the threshold.
WITH t AS (SELECT client_id, coalesce(sum(deposit_amount_eur), 0) AS total
           FROM finance_hourly GROUP BY client_id),
q AS (SELECT quantile_cont(total, 0.95) AS threshold FROM t),
r AS (SELECT row_number() OVER (PARTITION BY client_id ORDER BY timestamp_hour) AS rn,
             client_id, timestamp_hour FROM finance_hourly),
m AS (SELECT client_id, max(timestamp_hour) FILTER (WHERE rn = 2) AS std FROM r GROUP BY client_id),
h AS (SELECT DISTINCT offset_days FROM model_horizons WHERE model = 'std+4w'),
a AS (SELECT client_id, std AS anchor_time, std + to_days(h.offset_days) AS prediction_time
      FROM m, h WHERE std IS NOT NULL),
e AS (SELECT a.client_id, a.anchor_time, a.prediction_time,
             CASE WHEN count(f.client_id) > 0 THEN coalesce(sum(f.deposit_amount_eur), 0) END AS early_deposit
      FROM a LEFT JOIN finance_hourly f
        ON f.client_id = a.client_id AND f.timestamp_hour < a.prediction_time
      GROUP BY 1, 2, 3)
SELECT e.client_id, anchor_time, prediction_time, t.total AS total_deposit, early_deposit,
       t.total > q.threshold AS label
FROM e JOIN t ON t.client_id = e.client_id, q
WHERE NOT (coalesce(early_deposit > q.threshold, false) AND t.total > q.threshold)
