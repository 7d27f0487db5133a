-- The mean fall of the draught at unloading places, by size of ship.
SELECT
    CASE
        WHEN dwt IS NULL THEN 'UNKNOWN'
        WHEN dwt < 10000 THEN 'SHUTTLE'
        WHEN dwt < 35000 THEN 'HANDYSIZE'
        WHEN dwt < 60000 THEN 'HANDYMAX'
        WHEN dwt < 80000 THEN 'PANAMAX'
        ELSE 'CAPESIZE'
    END AS size_class,
    count(*) AS calls,
    count(*) FILTER (draught_drop) AS passing,
    avg(draught_arrive - draught_depart) AS mean_fall,
    avg(draught_arrive) AS mean_draught,
    mean_fall / mean_draught AS ratio
FROM classify_cargo_calls
WHERE unloads_grain AND 0 < draught_depart AND draught_depart < draught_arrive
GROUP BY size_class
