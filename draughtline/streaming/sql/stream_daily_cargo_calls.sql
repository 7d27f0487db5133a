-- Calls, loadings and discharges per day and country.
SELECT date_arrive::DATE AS arrival_date, coalesce(country, 'UNKNOWN') AS country,
    count(DISTINCT (vessel, poi, date_arrive)) AS calls,
    count(DISTINCT (vessel, poi, date_arrive)) FILTER (loads_grain AND draught_rise) AS loadings,
    count(DISTINCT (vessel, poi, date_arrive)) FILTER (unloads_grain AND draught_drop) AS discharges
FROM classify_cargo_calls
GROUP BY ALL
