-- Ships with more than three quick trips from a city to another and back.
WITH visits AS (
    SELECT imo, date_arrive, poi, [lo_country_code, lo_city_code] AS home
    FROM enrich_port_calls
    WHERE imo IS NOT NULL AND lo_country_code IS NOT NULL AND lo_city_code IS NOT NULL
    QUALIFY home IS DISTINCT FROM lag(home) OVER (PARTITION BY imo ORDER BY date_arrive, poi)
),
trips AS (
    SELECT imo, home, lead(home) OVER track AS far, epoch(lead(date_arrive, 2) OVER track - date_arrive) / 86400 AS days
    FROM visits
    WINDOW track AS (PARTITION BY imo ORDER BY date_arrive, poi)
    QUALIFY lead(home, 2) OVER track = home AND days <= 10
)
SELECT imo, home[1] AS home_country, home[2] AS home_city, far[1] AS far_country, far[2] AS far_city,
    count(*) AS round_trips, avg(days) AS mean_days
FROM trips
GROUP BY imo, home, far
HAVING round_trips > 3
