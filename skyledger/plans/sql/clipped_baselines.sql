WITH RECURSIVE passes AS (
    SELECT station_id, column_name, 0 AS pass, count(*) AS total, list(reading) AS remaining
    FROM ${usable_readings}
    WHERE column_name IN ('temperature', 'atmospheric_pressure', 'wind_speed')
    GROUP BY station_id, column_name
    UNION ALL
    SELECT station_id, column_name, pass + 1, total,
           [v FOR v IN remaining IF abs(v - mean) <= 3 * deviation + 1e-9] AS clipped
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation
          FROM passes)
    WHERE len(clipped) < len(remaining)
)
SELECT station_id, column_name, pass AS rounds, len(remaining) AS kept, total - kept AS removed,
       list_avg(remaining) AS value_mean, list_stddev_pop(remaining) AS value_stddev,
       list_min(remaining) AS value_min, list_max(remaining) AS value_max
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY station_id, column_name)
