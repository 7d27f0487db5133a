-- A report is a duplicate unless it is the first to have one of its voyages.
WITH compared AS (
    SELECT v.*,
        rec_id > min(rec_id) OVER (
            PARTITION BY vessel, imo, quantity, grade, port, v.date_depart, poi_depart, v.date_arrive, poi_arrive
        ) AS seen_before
    FROM (SELECT * FROM forward_voyages UNION ALL SELECT * FROM backward_voyages) v
    JOIN prepare_reports USING (rec_id)
)
SELECT * EXCLUDE (seen_before), bool_and(seen_before) OVER (PARTITION BY rec_id) AS duplicate
FROM compared
