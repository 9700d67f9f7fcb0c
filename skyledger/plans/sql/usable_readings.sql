-- The archive's readings that are finite and not the logger's error value.
SELECT * FROM ${archive_readings} WHERE isfinite(reading) AND reading <> -7999
