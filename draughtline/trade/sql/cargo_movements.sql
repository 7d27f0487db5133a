-- Each passage of a grade once, with the tonnes of its leading report.
WITH per_report AS (
    SELECT v.imo, v.grade, v.date_depart, poi_depart, v.date_arrive, poi_arrive, rec_id, v.charterer,
        side, v.archive_time, sum(v.quantity)::DECIMAL(28, 3) AS tonnes
    FROM build_voyages v
    JOIN prepare_reports USING (rec_id)
    WHERE poi_depart IS NOT NULL AND poi_arrive IS NOT NULL AND v.date_arrive > v.date_depart
    GROUP BY ALL
)
SELECT imo, grade, date_depart, poi_depart, date_arrive, poi_arrive,
    a.lo_country_code AS origin, b.lo_country_code AS destination, rec_id, charterer, tonnes,
    count(*) OVER movement AS reports, min(side) OVER movement <> max(side) OVER movement AS both_ends
FROM per_report
LEFT JOIN places a ON a.poi = poi_depart
LEFT JOIN places b ON b.poi = poi_arrive
WINDOW movement AS (PARTITION BY imo, grade, date_depart, poi_depart, date_arrive, poi_arrive)
QUALIFY row_number() OVER (movement ORDER BY side = 'LOAD' DESC, archive_time DESC, rec_id DESC) = 1
