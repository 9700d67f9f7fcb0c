SELECT station_id, timestamp_utc::DATE AS utc_date, min(batt_v) AS batt_min,
       list(tiltns ORDER BY tiltns NULLS LAST)[(count(tiltns) + 1) // 2] AS tiltns_median,
       list(tiltwe ORDER BY tiltwe NULLS LAST)[(count(tiltwe) + 1) // 2] AS tiltwe_median,
       coalesce(batt_min < 11.5, false) AS low_battery,
       coalesce(abs(tiltns_median) > 2 OR abs(tiltwe_median) > 2, false) AS off_level
FROM ${usable_archive}
GROUP BY station_id, utc_date
