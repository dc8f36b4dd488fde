-- Deposits before each model's prediction time, per anchored player.
WITH r AS (SELECT row_number() OVER (PARTITION BY client_id ORDER BY timestamp_hour) AS rn,
                  client_id, timestamp_hour FROM finance_hourly),
m AS (SELECT client_id, min(timestamp_hour) AS ftd,
             max(timestamp_hour) FILTER (WHERE rn = 2) AS std FROM r GROUP BY client_id),
h AS (SELECT DISTINCT model, anchor, offset_days FROM model_horizons),
a AS (SELECT h.model, m.client_id,
             (CASE WHEN h.anchor = 'FTD' THEN m.ftd ELSE m.std END) + to_days(h.offset_days) AS prediction_time
      FROM m, h WHERE (CASE WHEN h.anchor = 'FTD' THEN m.ftd ELSE m.std END) IS NOT NULL)
SELECT a.model, a.client_id, a.prediction_time,
       CASE WHEN count(f.client_id) > 0 THEN coalesce(sum(f.deposit_amount_eur), 0) END AS early_deposit
FROM a LEFT JOIN finance_hourly f
  ON f.client_id = a.client_id AND f.timestamp_hour < a.prediction_time
GROUP BY a.model, a.client_id, a.prediction_time
