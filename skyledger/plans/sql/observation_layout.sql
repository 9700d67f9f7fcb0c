-- Turns the enclosing statement's `readings` (id, column_name, reading) into one row per id.
SELECT *,
       CASE WHEN vp IS NULL THEN NULL
            WHEN NOT isfinite(vp) OR vp / 6.112 <= 0 THEN 'NaN'::DOUBLE
            ELSE 243.5 * ln(vp / 6.112) / (17.67 - ln(vp / 6.112)) END AS dewpoint_temp
FROM (
    PIVOT readings ON column_name IN (
        'batt_v', 'logger_temp', 'solar_flux_density_wm2', 'precipitation', 'strikes', 'dist',
        'wind_speed', 'wind_direction', 'windspdmax', 'temperature', 'vp', 'atmospheric_pressure',
        'humidity', 'rhtemp', 'tiltns', 'tiltwe', 'precipdrop', 'preciptip', 'precipec', 'tiltxy',
        'airtempmin', 'airtempmax', 'cs320_total_energy_mj', 'cs320_irradiance', 'cs320_vout',
        'cs320_temp', 'cs320_tilt', 'cs320_energy_mj'
    ) USING first(reading) GROUP BY id
)
