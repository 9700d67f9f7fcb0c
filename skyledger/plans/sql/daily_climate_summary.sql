WITH local AS (
    SELECT *, timestamp_utc + to_minutes(coalesce(utc_offset_min, 0)) AS local_time,
           CASE WHEN vp > 0 AND vp <= 80 THEN ln(vp / 6.112) END AS saturation
    FROM ${usable_archive} LEFT JOIN stations USING (station_id)
)
SELECT station_id, local_time::DATE AS local_date, count(*) AS row_count,
       min(temperature) AS temperature_min,
       first(local_time ORDER BY temperature, local_time)
           FILTER (temperature IS NOT NULL) AS min_time,
       max(temperature) AS temperature_max,
       first(local_time ORDER BY temperature DESC, local_time)
           FILTER (temperature IS NOT NULL) AS max_time,
       avg(243.5 * saturation / (17.67 - saturation)) AS dewpoint_mean,
       sum(precipitation) AS rain_mm, max(windspdmax) AS gust_max
FROM local GROUP BY ALL
