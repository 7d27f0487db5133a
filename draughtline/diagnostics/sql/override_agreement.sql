-- Whether the rules, left to themselves, reach the place or country that was entered by hand.
WITH automatic AS (
    SELECT rec_id, note, poi, lo_country_code
    FROM (
        SELECT rec_id, note, rule_no, poi_arrive AS poi FROM discharge_rule_findings
        UNION ALL SELECT rec_id, note, rule_no, poi_depart FROM loading_rule_findings
    )
    LEFT JOIN places USING (poi)
    QUALIFY rule_no = min(rule_no) OVER (PARTITION BY rec_id)
),
manual AS (
    SELECT rec_id, side, if(side = 'LOAD', poi_arrive, poi_depart) AS poi
    FROM apply_manual_voyages
    JOIN prepare_reports USING (rec_id)
    WHERE side IS NOT NULL
)
SELECT rec_id, side, any_value(note) AS note,
    bool_or(automatic.poi = manual.poi) IS TRUE AS same_place,
    bool_or(automatic.lo_country_code = places.lo_country_code) IS TRUE AS same_country
FROM manual
LEFT JOIN places ON places.poi = manual.poi
LEFT JOIN automatic USING (rec_id)
GROUP BY rec_id, side
