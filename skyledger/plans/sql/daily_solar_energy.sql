WITH points AS (
    SELECT station_id, timestamp_utc, solar_flux_density_wm2 AS flux
    FROM ${usable_archive} WHERE flux >= 0
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY station_id, timestamp_utc)
), segments AS (
    SELECT *, (flux + lead(flux) OVER series) / 2 AS mean_flux,
           (epoch_us(lead(timestamp_utc) OVER series) - epoch_us(timestamp_utc)) / 1e6 AS length_s
    FROM points WINDOW series AS (PARTITION BY station_id ORDER BY timestamp_utc)
)
SELECT station_id, (timestamp_utc + to_minutes(coalesce(utc_offset_min, 0)))::DATE AS local_date,
       count(*) AS segments, sum(length_s) AS covered_s,
       sum(mean_flux * length_s / 1e6) AS energy_mj
FROM segments LEFT JOIN stations USING (station_id)
WHERE length_s <= 7200
GROUP BY ALL
