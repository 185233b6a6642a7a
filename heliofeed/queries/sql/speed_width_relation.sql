SELECT catalog, count(*) AS n,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
    count(*) FILTER (speed > 1500 AND halfAngle > 50) AS both_above
FROM (
    SELECT *, try(ln(speed::DOUBLE)) AS x, halfAngle::DOUBLE AS y
    FROM analyses WHERE isfinite(speed) AND speed > 0 AND isfinite(halfAngle))
GROUP BY catalog
