-- Each declared name without an alias, with the city that at least three and over half of its voyages agree on.
WITH unlisted AS (
    SELECT declared_name, rec_id, side
    FROM resolve_declared_ports
    ANTI JOIN port_aliases ON name = declared_name
    WHERE declared_name NOT IN ('', 'TBN', 'N/A', 'TBA', 'TBC')
),
sightings AS (
    SELECT DISTINCT declared_name, (imo, if(side = 'LOAD', date_depart, date_arrive)) AS voyage,
        lo_country_code, lo_city_code
    FROM unlisted
    JOIN build_voyages USING (rec_id)
    JOIN places ON poi = if(side = 'LOAD', poi_arrive, poi_depart)
    WHERE lo_country_code IS NOT NULL AND lo_city_code IS NOT NULL
),
counted AS (
    SELECT declared_name, lo_country_code, lo_city_code, count(lo_city_code) AS agreeing,
        (SELECT count(DISTINCT voyage) FROM sightings b WHERE b.declared_name = a.declared_name) AS voyages
    FROM (SELECT DISTINCT declared_name FROM unlisted) a
    LEFT JOIN sightings USING (declared_name)
    GROUP BY a.declared_name, lo_country_code, lo_city_code
)
SELECT declared_name, if(agreeing >= 3 AND agreeing > voyages / 2, lo_country_code, NULL) AS country,
    if(country IS NULL, NULL, lo_city_code) AS city, agreeing, voyages
FROM counted
QUALIFY row_number() OVER (PARTITION BY declared_name ORDER BY agreeing DESC, lo_country_code, lo_city_code) = 1
