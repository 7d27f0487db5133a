-- Ships with more than 110% of their deadweight under way at a departure.
WITH loads AS (
    SELECT imo, sailed, coalesce(sum(tonnes), 0)::DECIMAL(28, 3) AS aboard
    FROM (SELECT DISTINCT imo, date_depart AS sailed FROM cargo_movements)
    JOIN cargo_movements USING (imo)
    WHERE date_depart <= sailed AND sailed < date_arrive
    GROUP BY ALL
)
SELECT imo, dwt, count(*) AS departures, count(*) FILTER (aboard > dwt::DECIMAL(28, 3) * 1.1) AS overloaded,
    max(aboard) AS peak_tonnes, first(sailed ORDER BY aboard DESC, sailed) AS peak_at
FROM loads
JOIN vessel_tonnage USING (imo)
WHERE dwt > 0
GROUP BY imo, dwt
HAVING overloaded > 0
