WITH pressures AS (
    SELECT payload_id, station_id, timestamp_utc, atmospheric_pressure
    FROM ${usable_archive} WHERE atmospheric_pressure IS NOT NULL
)
SELECT own.*, earlier.payload_id AS earlier_payload_id,
       own.atmospheric_pressure - earlier.atmospheric_pressure AS change_mbar
FROM pressures AS own LEFT JOIN pressures AS earlier
  ON earlier.station_id = own.station_id
 AND earlier.timestamp_utc BETWEEN own.timestamp_utc - INTERVAL 210 MINUTE
                               AND own.timestamp_utc - INTERVAL 180 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY own.payload_id ORDER BY earlier.timestamp_utc DESC, earlier.payload_id DESC) = 1
