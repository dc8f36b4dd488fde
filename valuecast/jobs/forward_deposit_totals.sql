-- Deposits in forward periods from two start dates, zero-filled.
WITH p(period_start, days) AS (VALUES
       (TIMESTAMPTZ '2021-01-01 00:00:00+00', 7), (TIMESTAMPTZ '2021-01-01 00:00:00+00', 14),
       (TIMESTAMPTZ '2021-02-01 00:00:00+00', 7), (TIMESTAMPTZ '2021-02-01 00:00:00+00', 14)),
     c AS (SELECT DISTINCT client_id FROM finance_hourly)
SELECT c.client_id, p.period_start, p.days::BIGINT AS days,
       coalesce((SELECT sum(f.deposit_amount_eur) FROM finance_hourly f
                 WHERE f.client_id = c.client_id
                   AND f.timestamp_hour >= p.period_start
                   AND f.timestamp_hour < p.period_start + to_days(p.days)), 0)
         AS total_deposit
FROM c, p
