-- The manual, matched and intermediate rows, each with the number of calls that show it to be a false discharge.
WITH found AS (
    SELECT * FROM apply_manual_voyages
    UNION ALL SELECT * FROM match_discharges
    UNION ALL SELECT * EXCLUDE (port_country, port_city) FROM intermediate_discharges
),
evidence AS (
    SELECT imo, poi, date_arrive, list(draught_depart - draught_arrive) AS changes
    FROM enrich_port_calls
    GROUP BY ALL
)
SELECT found.*,
    if(sum(list_sum(changes)) OVER (PARTITION BY rec_id) < 0, coalesce(len([x FOR x IN changes IF x = 0]), 0), 0)
        AS false_calls
FROM found
JOIN prepare_reports r USING (rec_id)
LEFT JOIN evidence e ON e.imo = r.imo AND e.poi = found.poi_arrive AND e.date_arrive = found.date_arrive
