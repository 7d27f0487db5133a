-- The loading reports without a voyage.
SELECT * EXCLUDE (date_arrive, side) RENAME (country AS dis_country_decl, city AS dis_city_decl, poi AS poi_depart)
FROM unmatched_reports
WHERE side = 'LOAD'
