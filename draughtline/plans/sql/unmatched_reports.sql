-- The reports with a side that are neither published nor duplicates, once per declared place.
SELECT country, city, r.*
FROM prepare_reports r
JOIN resolve_declared_ports USING (rec_id)
ANTI JOIN split_quantity USING (rec_id)
ANTI JOIN (SELECT rec_id FROM mark_duplicate_voyages WHERE duplicate) USING (rec_id)
