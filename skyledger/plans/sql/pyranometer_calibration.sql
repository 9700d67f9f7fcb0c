WITH fitted AS (
    SELECT station_id, solar_flux_density_wm2 AS x, cs320_irradiance AS y,
           regr_slope(y, x) OVER station AS line_slope,
           regr_intercept(y, x) OVER station AS line_intercept
    FROM ${usable_archive} WHERE x >= 20 AND y IS NOT NULL
    WINDOW station AS (PARTITION BY station_id)
)
SELECT station_id, count(*) AS pairs, any_value(line_slope) AS slope,
       any_value(line_intercept) AS intercept,
       sqrt(avg((y - line_slope * x - line_intercept) ^ 2)) AS rmse
FROM fitted GROUP BY station_id HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
