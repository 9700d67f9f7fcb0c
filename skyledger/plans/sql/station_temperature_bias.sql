WITH RECURSIVE shared AS (
    SELECT station_id, site_id, hour_start, temperature_mean
    FROM ${hourly_temperatures} JOIN stations USING (station_id)
    WHERE site_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY site_id, hour_start) >= 2
), fits AS (
    SELECT station_id, site_id, count(*) AS hours, 0::DOUBLE AS bias, 0 AS iteration
    FROM shared GROUP BY station_id, site_id
    UNION ALL
    SELECT station_id, site_id, count(*), avg(temperature_mean - signal), iteration + 1
    FROM (
        SELECT *, avg(temperature_mean - bias) OVER (PARTITION BY site_id, hour_start) AS signal
        FROM shared JOIN fits USING (station_id, site_id) WHERE iteration < 20
    )
    GROUP BY station_id, site_id, iteration
)
SELECT station_id, site_id, hours, bias FROM fits WHERE iteration = 20
