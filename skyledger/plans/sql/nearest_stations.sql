WITH pairs AS (
    SELECT own.station_id, other.station_id AS neighbour_id,
           2 * 6371 * asin(least(list_distance(own.point, other.point) / 2, 1)) AS distance_km
    FROM ${located_stations} AS own JOIN ${located_stations} AS other
      ON other.latitude BETWEEN own.latitude - 1 AND own.latitude + 1
     AND other.station_id <> own.station_id
)
SELECT station_id,
       row_number() OVER (PARTITION BY station_id
                          ORDER BY round(distance_km * 1000), neighbour_id)::INT AS neighbour_rank,
       neighbour_id, distance_km
FROM pairs WHERE distance_km <= 50
QUALIFY neighbour_rank <= 5
