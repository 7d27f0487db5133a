-- Hours from the start of a port stay to its first cargo call, by city and month.
WITH waits AS (
    SELECT country, city, stay_start, epoch(min(date_arrive) - stay_start) / 3600 AS wait_hours
    FROM calls_in_stays
    WHERE loads_grain AND draught_rise OR unloads_grain AND draught_drop
    GROUP BY vessel, country, city, stay_start
)
SELECT country, city, date_trunc('month', stay_start)::DATE AS stay_month, count(*) AS stays,
    count(*) FILTER (wait_hours > 0) AS waited, avg(wait_hours) AS mean_wait_hours, max(wait_hours) AS max_wait_hours
FROM waits
GROUP BY ALL
