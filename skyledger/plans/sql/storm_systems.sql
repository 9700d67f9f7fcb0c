WITH RECURSIVE rain AS (
    SELECT station_id, precipitation, date_trunc('hour', timestamp_utc) AS hour_start,
           floor(4 * latitude)::INT AS lat_cell,
           CASE WHEN longitude = 180 THEN -720 ELSE floor(4 * longitude)::INT END AS lon_cell,
           dense_rank() OVER (ORDER BY hour_start, lat_cell, lon_cell) AS cell
    FROM ${wet_rows} JOIN ${located_stations} USING (station_id)
), cells AS (SELECT DISTINCT cell, hour_start, lat_cell, lon_cell FROM rain),
touching AS (
    SELECT a.cell AS source, b.cell AS target
    FROM cells AS a JOIN cells AS b
      ON b.hour_start BETWEEN a.hour_start - INTERVAL 1 HOUR AND a.hour_start + INTERVAL 1 HOUR
     AND abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) IN (0, 1, 1439)
), reached (cell, origin) AS (
    SELECT cell, cell FROM cells
    UNION
    SELECT target, origin FROM reached JOIN touching ON source = cell WHERE target > origin
)
SELECT min(hour_start) AS first_hour, arg_min(lat_cell, cell) AS lat_cell,
       arg_min(lon_cell, cell) AS lon_cell, max(hour_start) AS last_hour,
       count(DISTINCT cell) AS cells, count(DISTINCT station_id) AS stations,
       sum(precipitation) AS rain_mm
FROM rain JOIN (SELECT cell, min(origin) AS system FROM reached GROUP BY cell) USING (cell)
GROUP BY system
