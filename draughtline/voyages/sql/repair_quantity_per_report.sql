-- Each suspect quantity revised on its own, compared with the repair by ship.
WITH both_ways AS (
    SELECT rec_id, reported_quantity, quantity AS by_ship, if(suspect IS NULL, reported_quantity, revised) AS alone
    FROM repair_quantity
    LEFT JOIN suspect_quantities USING (rec_id)
)
SELECT rec_id, reported_quantity, alone AS quantity, alone IS DISTINCT FROM by_ship AS differs
FROM both_ways
