-- All fitting pairs of an unmatched loading and an unmatched discharge, and the nearest for each report.
WITH fitting AS MATERIALIZED (
    SELECT DISTINCT imo, l.rec_id AS load_id, l.operation_date AS load_date, l.port AS load_port, poi_depart,
        date_depart, d.rec_id AS discharge_id, d.operation_date AS discharge_date, d.port AS discharge_port,
        poi_arrive, date_arrive
    FROM unmatched_loads l
    JOIN unmatched_discharges d USING (imo, grade)
    WHERE poi_depart IS NOT NULL AND poi_arrive IS NOT NULL
        AND date_arrive BETWEEN date_depart + INTERVAL 1 DAY AND date_depart + INTERVAL 80 DAY
),
chosen AS (
    SELECT load_id AS rec_id, 'LOAD' AS side, discharge_id AS partner_rec_id, imo, load_date AS operation_date,
        load_port AS port, poi_arrive AS poi, f.date_arrive, NULL::TIMESTAMP AS date_depart
    FROM fitting f
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY f.date_arrive, discharge_id) = 1
    UNION ALL
    SELECT discharge_id, 'DISCHARGE', load_id, imo, discharge_date, discharge_port, poi_depart, NULL, f.date_depart
    FROM fitting f
    QUALIFY row_number() OVER (PARTITION BY discharge_id ORDER BY f.date_depart DESC, load_id) = 1
)
SELECT * REPLACE (upper(trim(port, ' ')) AS port) FROM chosen WHERE operation_date IS NOT NULL AND port IS NOT NULL
