-- One run's exports and open cargoes per origin and month.
WITH entries AS (
    SELECT origin, date_depart, tonnes, NULL AS afloat FROM cargo_movements WHERE origin <> destination
    UNION ALL
    SELECT lo_country_code, date_depart, NULL, quantity
    FROM build_voyages
    JOIN places ON poi = poi_depart
    WHERE note = 'OPEN VOYAGE' AND lo_country_code IS NOT NULL
)
SELECT '$commodity' AS cmdty, TIMESTAMP '$run_time' AS seen, origin,
    date_trunc('month', date_depart)::DATE AS depart_month, sum(tonnes) AS exported, sum(afloat) AS afloat
FROM entries
GROUP BY ALL
