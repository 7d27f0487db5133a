-- Declared against final discharge countries.
WITH declared AS (
    SELECT rec_id, min(country) AS declared_country
    FROM resolve_declared_ports
    WHERE side = 'LOAD'
    GROUP BY rec_id
    HAVING count(DISTINCT country) = 1
),
reached AS (
    SELECT rec_id, first(lo_country_code ORDER BY date_arrive DESC, poi_arrive) AS actual_country
    FROM build_voyages
    JOIN places ON poi = poi_arrive
    WHERE date_arrive IS NOT NULL AND lo_country_code IS NOT NULL
    GROUP BY rec_id
)
SELECT declared_country, actual_country, count(*) AS reports, declared_country <> actual_country AS diverted,
    count(*) / sum(count(*)) OVER (PARTITION BY declared_country) AS share
FROM declared
JOIN reached USING (rec_id)
GROUP BY declared_country, actual_country
