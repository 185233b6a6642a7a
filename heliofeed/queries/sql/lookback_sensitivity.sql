WITH fetched AS (
    SELECT lookback_days, year(event_day)::INT AS event_year,
        len([days FOR days IN range(lookback_days + 1)
            IF isodow(event_day + days::INT) = 7 AND event_day + days::INT >= uploaded_at]) AS times
    FROM analyses, (VALUES (7), (14), (28), (56)) AS lookbacks(lookback_days)
    WHERE is_wanted AND event_day IS NOT NULL)
SELECT lookback_days, event_year, count(*) AS analyses, count(*) FILTER (times > 0) AS caught,
    caught / count(*) AS caught_share, sum(times)::BIGINT AS fetches
FROM fetched
GROUP BY lookback_days, event_year
