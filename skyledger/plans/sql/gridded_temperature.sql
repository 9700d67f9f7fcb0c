WITH bands AS (
    SELECT *, (round(latitude * 4) + unnest(range(-3, 4))) / 4 + 0.0 AS node_lat
    FROM ${located_stations}
), nodes AS (
    SELECT *, unnest(range(-720, 720)) / 4 AS node_lon FROM bands WHERE abs(node_lat) < 90
), distances AS (
    SELECT station_id, node_lat, node_lon, 2 * 6371 * asin(least(list_distance(point, [
               cos(radians(node_lat)) * cos(radians(node_lon)),
               cos(radians(node_lat)) * sin(radians(node_lon)),
               sin(radians(node_lat))]) / 2, 1)) AS km
    FROM nodes
)
SELECT node_lat, node_lon, hour_start, count(*) AS stations,
       sum(temperature_mean / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS temperature
FROM distances JOIN ${hourly_temperatures} USING (station_id)
WHERE km <= 30
GROUP BY ALL
