-- The numbered reports with repaired quantity and direction, and their side.
WITH repaired AS (
    SELECT r.* REPLACE (q.quantity AS quantity, coalesce(d.direction, r.direction) AS direction)
    FROM number_grain_reports r
    JOIN repair_quantity q USING (rec_id)
    LEFT JOIN infer_direction d USING (rec_id)
)
SELECT *, CASE upper(trim(direction, ' ')) WHEN 'LOAD' THEN 'LOAD' WHEN 'DISCHARGE' THEN 'DISCHARGE' END AS side
FROM repaired
