WITH standardized AS (
    SELECT payload_id, station_id, timestamp_utc,
           (temperature - avg(temperature) OVER station) / stddev(temperature) OVER station AS a,
           (rhtemp - avg(rhtemp) OVER station) / stddev(rhtemp) OVER station AS b,
           (logger_temp - avg(logger_temp) OVER station) / stddev(logger_temp) OVER station AS c,
           corr(temperature, rhtemp) OVER station AS ab,
           corr(temperature, logger_temp) OVER station AS ac,
           corr(rhtemp, logger_temp) OVER station AS bc,
           1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc AS determinant
    FROM ${usable_archive} WHERE temperature + rhtemp + logger_temp IS NOT NULL
    WINDOW station AS (PARTITION BY station_id)
    QUALIFY count(*) OVER station >= 30 AND isfinite(determinant) AND determinant > 1e-8
        AND count(DISTINCT temperature) OVER station > 1
        AND count(DISTINCT rhtemp) OVER station > 1
        AND count(DISTINCT logger_temp) OVER station > 1
)
SELECT payload_id, station_id, timestamp_utc,
       (a * a * (1 - bc * bc) + b * b * (1 - ac * ac) + c * c * (1 - ab * ab)
        + 2 * (a * b * (ac * bc - ab) + a * c * (ab * bc - ac) + b * c * (ab * ac - bc)))
           / determinant AS score,
       score > 16.27 AS anomalous
FROM standardized
