-- The published voyage table.
SELECT rec_id, vessel, r.imo, vessel_id, operation, operation_date,
    if(v.quantity = 0, dwt, v.quantity) AS quantity, grade, unit, direction, port,
    if(contains(note, 'BETWEEN'), lo_country_code, port_country) AS port_country,
    if(contains(note, 'BETWEEN'), lo_city_code, port_city) AS port_city,
    v.date_depart, poi_depart, v.date_arrive, poi_arrive,
    charterer, supplier, receiver, source_file, source_sheet, report_date, archive_time,
    TIMESTAMP '$run_time' AS update_time, note
FROM split_quantity v
JOIN prepare_reports r USING (rec_id)
LEFT JOIN vessel_tonnage USING (imo)
LEFT JOIN places ON places.poi = poi_arrive
