-- The stations that have a valid position, with that position as a point on the unit sphere.
SELECT *, [cos(radians(latitude)) * cos(radians(longitude)),
           cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS point
FROM stations WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
