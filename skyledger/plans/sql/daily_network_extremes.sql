WITH categories (category, column_name, sign) AS (
    VALUES ('hottest', 'temperature', -1), ('coldest', 'temperature', 1),
           ('gustiest', 'windspdmax', -1)
), extremes AS (
    SELECT *, timestamp_utc::DATE AS utc_date
    FROM ${usable_readings} JOIN categories USING (column_name)
    QUALIFY row_number() OVER (
        PARTITION BY utc_date, category, station_id ORDER BY sign * reading, timestamp_utc) = 1
)
SELECT utc_date, category,
       row_number() OVER (PARTITION BY utc_date, category ORDER BY sign * reading, station_id)::INT
           AS place,
       station_id, station_name, reading, timestamp_utc AS observed_at
FROM extremes LEFT JOIN stations USING (station_id)
QUALIFY place <= 10
