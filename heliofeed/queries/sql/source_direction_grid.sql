SELECT least(floor(latitude / 10) * 10, 80)::INT AS lat_cell,
    if(longitude = 180, -180, floor(longitude / 10) * 10)::INT AS lon_cell,
    count(*) AS ejections, count(*) FILTER (speed > 1500) AS fast, avg(speed) AS mean_speed,
    count(*) / sum(count(*)) OVER () AS share
FROM ejections
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND isfinite(speed)
GROUP BY lat_cell, lon_cell
