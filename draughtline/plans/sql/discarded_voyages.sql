-- False discharges, once per call that shows them, and duplicates.
WITH thrown_out AS (
    SELECT * EXCLUDE (false_calls), unnest(repeat(['FAKE MULTI DISCH'], false_calls)) AS discard_reason
    FROM screened_discharges
    UNION ALL
    SELECT * EXCLUDE (duplicate), 'DUPLICATED VOYAGE' FROM mark_duplicate_voyages WHERE duplicate
)
SELECT rec_id, vessel, imo, vessel_id, operation, operation_date, quantity, grade, unit, direction, port,
    if(contains(note, 'BETWEEN'), lo_country_code, port_country) AS port_country,
    if(contains(note, 'BETWEEN'), lo_city_code, port_city) AS port_city,
    v.date_depart, poi_depart, v.date_arrive, poi_arrive,
    charterer, supplier, receiver, source_file, source_sheet, report_date, archive_time,
    TIMESTAMP '$run_time' AS update_time, note, discard_reason
FROM thrown_out v
JOIN prepare_reports USING (rec_id)
LEFT JOIN places ON places.poi = poi_arrive
