SELECT payload_id, station_id, timestamp_utc, temperature, vp, humidity,
       100 * vp / (6.112 * exp(17.67 * temperature / (temperature + 243.5))) AS implied_humidity
FROM ${usable_archive}
WHERE abs(implied_humidity - humidity) > 5
