-- The direction of each call that reports marked X refer to.
SELECT imo, poi, date_arrive, upper(trim(direction, ' ')) AS direction, count(*) AS reports
FROM infer_direction
WHERE imo IS NOT NULL AND poi IS NOT NULL AND date_arrive IS NOT NULL
GROUP BY ALL
