-- The discharge reports without a voyage.
SELECT * EXCLUDE (date_depart, side) RENAME (country AS load_country_decl, city AS load_city_decl, poi AS poi_arrive)
FROM unmatched_reports
WHERE side = 'DISCHARGE'
