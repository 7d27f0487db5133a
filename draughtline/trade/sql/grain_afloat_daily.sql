-- What is at sea at each midnight, from one row per cargo and day.
WITH cargoes AS (
    SELECT imo, destination, tonnes, date_depart, date_arrive - INTERVAL 1 MICROSECOND AS last_instant
    FROM cargo_movements
    UNION ALL
    SELECT imo, NULL, quantity, date_depart, TIMESTAMP '$run_time' FROM build_voyages WHERE note = 'OPEN VOYAGE'
),
days AS (
    SELECT *, unnest(generate_series(date_depart::DATE::TIMESTAMP, last_instant, INTERVAL 1 DAY)) AS midnight
    FROM cargoes
)
SELECT midnight::DATE AS afloat_date, coalesce(destination, 'UNKNOWN') AS destination,
    count(*) AS cargoes, count(DISTINCT imo) AS ships, coalesce(sum(tonnes), 0)::DECIMAL(28, 3) AS tonnes
FROM days
WHERE midnight >= date_depart
GROUP BY ALL
