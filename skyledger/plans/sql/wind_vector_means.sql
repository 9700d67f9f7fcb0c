WITH means AS (
    SELECT station_id, date_trunc('hour', timestamp_utc) AS hour_start, count(*) AS readings,
           avg(wind_speed) AS scalar_speed,
           avg(wind_speed * sin(radians(wind_direction))) AS east,
           avg(wind_speed * cos(radians(wind_direction))) AS north,
           sqrt(east * east + north * north) AS length,
           degrees(atan2(east, north)) AS angle,
           round(CASE WHEN angle < 0 THEN angle + 360 ELSE angle END, 3) AS bearing
    FROM ${usable_archive}
    WHERE wind_speed >= 0 AND wind_direction BETWEEN 0 AND 360
    GROUP BY station_id, hour_start
)
SELECT station_id, hour_start, readings, scalar_speed,
       CASE WHEN length < 1e-9 THEN 0 ELSE length END AS vector_speed,
       CASE WHEN length < 1e-9 THEN NULL WHEN bearing = 360 THEN 0 ELSE bearing END
           AS vector_direction
FROM means
