-- One voyage for each report and override that name the same operation.
WITH paired AS (
    SELECT rec_id,
        CASE side
            WHEN 'LOAD' THEN
                {date_depart: r.date_depart, poi_depart: r.poi, date_arrive: o.date_arrive, poi_arrive: o.poi}
            WHEN 'DISCHARGE' THEN
                {date_depart: o.date_depart, poi_depart: o.poi, date_arrive: r.date_arrive, poi_arrive: r.poi}
        END AS ends
    FROM prepare_reports r
    JOIN voyage_overrides o USING (imo, operation_date)
    WHERE upper(trim(r.port, ' ')) = upper(trim(o.port, ' '))
)
SELECT rec_id, ends.*, 'FIND LOAD/DISCH BY X_TABLE' AS note
FROM paired
