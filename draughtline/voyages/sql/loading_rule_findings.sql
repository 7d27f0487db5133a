-- What each loading rule keeps on its own, from all pairs of a discharge and an earlier call.
WITH candidates AS (
    SELECT rec_id, c.date_depart, c.poi AS poi_depart, r.date_arrive, r.poi AS poi_arrive, c.date_arrive AS began,
        c.country AS depart_country, c.city AS depart_city,
        [c.country = d.country AND c.city = d.city, c.country = d.country, c.region = d.region, true] AS fits_rule
    FROM prepare_reports r
    JOIN resolve_declared_ports d USING (rec_id)
    JOIN classify_cargo_calls c USING (imo)
    WHERE r.side = 'DISCHARGE' AND loads_grain AND draught_rise
      AND c.date_arrive < r.date_arrive AND r.date_arrive <= c.date_arrive + INTERVAL 80 DAY
),
rules (rule_no, name) AS (VALUES (1, 'CITY'), (2, 'COUNTRY'), (3, 'REGION'), (4, '1ST POS DRAUGHT CHANGE DEPART'))
SELECT rec_id, date_depart, poi_depart, date_arrive, poi_arrive, 'FIND LOAD BY ' || name AS note,
    depart_country, depart_city, rule_no
FROM candidates
JOIN rules ON fits_rule[rule_no]
WINDOW latest_first AS (PARTITION BY rec_id, rule_no ORDER BY began DESC, date_depart DESC NULLS LAST, poi_depart)
QUALIFY if(
    rule_no < 4,
    date_depart + INTERVAL 10 DAY >= first_value(date_depart) OVER latest_first,
    row_number() OVER latest_first = 1
)
