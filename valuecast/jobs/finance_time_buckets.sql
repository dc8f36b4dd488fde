-- Reporting periods of every distinct finance hour.
SELECT DISTINCT timestamp_hour, 'All Time' AS all_time,
       strftime(timestamp_hour AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
       strftime(timestamp_hour AT TIME ZONE 'UTC', '%Y') || '-Q' || quarter(timestamp_hour AT TIME ZONE 'UTC')::VARCHAR AS year_quarter,
       strftime(timestamp_hour AT TIME ZONE 'UTC', '%Y') || CASE WHEN month(timestamp_hour AT TIME ZONE 'UTC') <= 6 THEN '-H1' ELSE '-H2' END AS half_year,
       strftime(timestamp_hour AT TIME ZONE 'UTC', '%Y') AS full_year
FROM finance_hourly
