SELECT strftime(event_time, '%Y-Q') || quarter(event_time) AS quarter, measure, count(*) AS n,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.99) AS p99
FROM (UNPIVOT ejections ON speed, halfAngle INTO NAME measure VALUE value)
WHERE event_time IS NOT NULL AND isfinite(value)
GROUP BY ALL
