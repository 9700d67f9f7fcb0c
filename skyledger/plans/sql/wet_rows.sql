-- The archive rows that report rain.
SELECT station_id, timestamp_utc, precipitation FROM ${usable_archive} WHERE precipitation > 0
