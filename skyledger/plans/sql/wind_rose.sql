WITH classified AS (
    SELECT station_id,
           CASE WHEN wind_speed < 0.5 THEN -1
                ELSE floor((wind_direction + 11.25) / 22.5)::INT % 16 END AS sector,
           CASE WHEN wind_speed < 0.5 THEN 0 WHEN wind_speed < 2 THEN 1 WHEN wind_speed < 5 THEN 2
                WHEN wind_speed < 10 THEN 3 ELSE 4 END AS speed_class
    FROM ${usable_archive}
    WHERE wind_speed >= 0 AND wind_direction BETWEEN 0 AND 360
)
SELECT *, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share
FROM classified GROUP BY station_id, sector, speed_class
