WITH ranges AS (
    SELECT column_name, max(min_valid) FILTER (NOT isnan(min_valid)) AS low,
           min(max_valid) FILTER (NOT isnan(max_valid)) AS high
    FROM sensor_fields GROUP BY column_name
)
SELECT payload_id, column_name, station_id, timestamp_utc, reading,
       CASE WHEN isnan(reading) THEN 'nan' WHEN isinf(reading) THEN 'infinite'
            WHEN reading = -7999 THEN 'sentinel'
            WHEN reading < low THEN 'low' WHEN reading > high THEN 'high' END AS flag
FROM ${archive_readings} LEFT JOIN ranges USING (column_name)
WHERE flag IS NOT NULL
