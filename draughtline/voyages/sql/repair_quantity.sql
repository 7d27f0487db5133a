-- A ship's implausible quantities all become the revision of its lowest suspect one.
WITH ships AS (SELECT imo, first(revised ORDER BY suspect) AS revised FROM suspect_quantities GROUP BY imo),
judged AS (
    SELECT rec_id, r.imo, dwt, quantity, revised,
        (ships.imo IS NOT NULL AND (quantity < 1000 OR quantity > dwt)) IS TRUE AS repaired
    FROM number_grain_reports r
    LEFT JOIN vessel_tonnage t ON t.imo = r.imo
    LEFT JOIN ships ON ships.imo = r.imo
)
SELECT rec_id, imo, dwt, quantity AS reported_quantity, if(repaired, revised, quantity) AS quantity, repaired
FROM judged
