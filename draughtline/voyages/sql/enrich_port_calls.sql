-- Every call with its ship number, country and city.
SELECT imo, lo_country_code, lo_city_code, port_calls.*
FROM port_calls
LEFT JOIN vessels USING (vessel)
LEFT JOIN places USING (poi)
WHERE date_arrive < TIMESTAMP '$known_before'
