-- Each movement entered in every month from its departure to its arrival.
WITH entries AS (
    SELECT first_origin, destination, hops, coalesce(tonnes, 0) AS tonnes,
        date_trunc('month', date_depart)::TIMESTAMP AS sailed, date_trunc('month', date_arrive)::TIMESTAMP AS landed,
        unnest(generate_series(sailed, landed, INTERVAL 1 MONTH)) AS opens
    FROM cargo_movements
    JOIN trace_cargo_origins USING (imo, grade, date_depart, poi_depart, date_arrive, poi_arrive)
)
SELECT first_origin, destination, opens::DATE AS ledger_month,
    sum(if(sailed < opens AND landed >= opens, tonnes, 0))::DECIMAL(28, 3) AS opening_tonnes,
    sum(if(sailed = opens, tonnes, 0))::DECIMAL(28, 3) AS shipped_tonnes,
    sum(if(sailed = opens AND hops > 0, tonnes, 0))::DECIMAL(28, 3) AS reshipped_tonnes,
    sum(if(landed = opens, tonnes, 0))::DECIMAL(28, 3) AS landed_tonnes,
    sum(if(sailed <= opens AND landed > opens, tonnes, 0))::DECIMAL(28, 3) AS closing_tonnes
FROM entries
GROUP BY ALL
