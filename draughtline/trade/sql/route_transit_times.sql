-- Passage times between each pair of countries.
SELECT origin, destination, count(*) AS movements, min(days) AS min_days, avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM (SELECT *, epoch(date_arrive - date_depart) / 86400 AS days FROM cargo_movements)
WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination
