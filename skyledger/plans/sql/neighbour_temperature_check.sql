WITH hourly AS (SELECT * FROM ${hourly_temperatures})
SELECT own.station_id, own.hour_start, own.temperature_mean, count(*)::INT AS neighbours,
       median(other.temperature_mean) AS neighbour_median,
       round(abs(own.temperature_mean - neighbour_median), 6) > 3 AS suspect
FROM hourly AS own
JOIN ${nearest_stations} USING (station_id)
JOIN hourly AS other ON other.station_id = neighbour_id AND other.hour_start = own.hour_start
GROUP BY own.station_id, own.hour_start, own.temperature_mean
HAVING count(*) >= 2
