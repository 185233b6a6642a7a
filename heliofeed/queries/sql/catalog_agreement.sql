WITH speeds AS (
    SELECT associatedCMEID, catalog, avg(speed::DOUBLE) AS speed
    FROM analyses WHERE associatedCMEID <> '' AND isfinite(speed) AND speed > 0
    GROUP BY ALL)
SELECT a.catalog AS catalog_a, b.catalog AS catalog_b, count(*) AS shared_ejections,
    avg(abs(a.speed - b.speed)) AS mean_abs_diff, geomean(a.speed / b.speed) AS speed_ratio
FROM speeds AS a JOIN speeds AS b USING (associatedCMEID)
WHERE a.catalog < b.catalog
GROUP BY ALL
