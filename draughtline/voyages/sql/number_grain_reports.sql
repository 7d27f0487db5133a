-- The reports of the commodity, numbered in the order of their content.
SELECT
    10000 + row_number() OVER (
        ORDER BY vessel, operation_date, imo, vessel_id, operation, quantity, grade, unit, direction, port,
            lo_country_code, lo_city_code, next_port, previous_port, poi, date_arrive, date_depart,
            charterer, supplier, receiver, source_file, source_sheet, report_date, archive_time
    ) AS rec_id,
    * RENAME (lo_country_code AS port_country, lo_city_code AS port_city)
FROM agent_reports
SEMI JOIN commodity_catalog ON code = grade AND cmdty = '$commodity'
WHERE archive_time < TIMESTAMP '$known_before'
