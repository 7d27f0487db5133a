-- The reports with a suspect quantity, and what each would be revised to on its own.
SELECT rec_id, imo, quantity AS suspect,
    CASE
        WHEN quantity > 0 AND quantity::DECIMAL(30, 3) * 1000 < dwt THEN quantity::DECIMAL(30, 3) * 1000
        WHEN quantity < dwt AND dwt < quantity::DECIMAL(30, 3) * 4 THEN quantity
        ELSE dwt
    END::DECIMAL(18, 3) AS revised
FROM number_grain_reports
LEFT JOIN vessel_tonnage USING (imo)
WHERE imo IS NOT NULL AND (quantity < 1000 OR quantity > dwt::DECIMAL(30, 3) * 1.1)
