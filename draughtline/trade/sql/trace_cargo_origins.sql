-- Each movement followed back through its feeders, one step at a time.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT row_number() OVER () AS id, m.*, a.lo_city_code AS from_city, b.lo_city_code AS to_city
    FROM cargo_movements m
    LEFT JOIN places a ON a.poi = poi_depart
    LEFT JOIN places b ON b.poi = poi_arrive
),
feeders AS MATERIALIZED (
    SELECT m.id, first(f.id ORDER BY f.date_arrive DESC, f.imo, f.date_depart, f.poi_depart, f.poi_arrive) AS feeder
    FROM moves m
    JOIN moves f ON f.grade = m.grade AND f.destination = m.origin AND f.to_city = m.from_city
    WHERE m.date_depart BETWEEN f.date_arrive AND f.date_arrive + INTERVAL 30 DAY
    GROUP BY m.id
),
chains (id, first_id, hops) AS (
    SELECT id, id, 0 FROM moves ANTI JOIN feeders USING (id)
    UNION ALL SELECT feeders.id, first_id, hops + 1 FROM chains JOIN feeders ON feeder = chains.id
)
SELECT m.imo, m.grade, m.date_depart, m.poi_depart, m.date_arrive, m.poi_arrive, hops,
    f.poi_depart AS first_poi, f.origin AS first_origin, f.date_depart AS first_depart
FROM chains
JOIN moves m USING (id)
JOIN moves f ON f.id = first_id
