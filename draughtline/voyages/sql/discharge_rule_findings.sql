-- What each discharge rule keeps on its own, from all pairs of a loading and a later call.
WITH candidates AS (
    SELECT rec_id, r.date_depart, r.poi AS poi_depart, c.date_arrive, c.poi AS poi_arrive, draught_drop,
        c.country AS arr_country, c.city AS arr_city,
        [
            c.country = d.country AND c.city = d.city,
            c.country = d.country,
            c.region = d.region,
            c.date_arrive >= r.date_depart + INTERVAL 24 HOUR
        ] AS fits_level
    FROM prepare_reports r
    JOIN resolve_declared_ports d USING (rec_id)
    JOIN classify_cargo_calls c USING (imo)
    WHERE r.side = 'LOAD' AND unloads_grain
      AND c.date_arrive >= r.date_depart AND c.date_arrive <= r.date_depart + INTERVAL 80 DAY
),
rules (rule_no, level, needs_drop, name) AS (
    VALUES
        (1, 1, true, 'CITY WITH'), (2, 1, false, 'CITY WITHOUT'),
        (3, 2, true, 'COUNTRY WITH'), (4, 2, false, 'COUNTRY WITHOUT'),
        (5, 3, true, 'REGION WITH'), (6, 3, false, 'REGION WITHOUT'),
        (7, 4, true, '1ST ARRIVAL WITH'), (8, 4, false, '1ST ARRIVAL WITHOUT')
)
SELECT rec_id, date_depart, poi_depart, date_arrive, poi_arrive, 'FIND DISCHARGE BY ' || name || ' DRAFT' AS note,
    arr_country, arr_city, rule_no
FROM candidates
JOIN rules ON fits_level[level] AND (draught_drop OR NOT needs_drop)
WINDOW in_order AS (PARTITION BY rec_id, rule_no ORDER BY date_arrive, poi_arrive)
QUALIFY if(
    needs_drop AND level < 4,
    date_arrive <= first(date_arrive) OVER in_order + INTERVAL 10 DAY,
    row_number() OVER in_order = 1
)
