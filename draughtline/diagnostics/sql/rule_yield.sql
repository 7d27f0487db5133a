-- What each rule contributes to the published table, and how much of it the other end confirms.
WITH sided AS (SELECT v.*, side FROM build_voyages v JOIN prepare_reports USING (rec_id)),
marked AS (
    SELECT *,
        EXISTS (
            SELECT 1 FROM sided b
            WHERE b.side <> a.side AND b.imo = a.imo AND b.grade = a.grade
              AND b.date_depart = a.date_depart AND b.poi_depart = a.poi_depart
              AND b.date_arrive = a.date_arrive AND b.poi_arrive = a.poi_arrive
        ) AS is_confirmed
    FROM sided a
)
SELECT replace(note, '--REVISED', '') AS rule, count(DISTINCT rec_id) AS reports, count(*) AS voyages,
    coalesce(sum(quantity), 0)::DECIMAL(28, 3) AS tonnes, count(*) FILTER (is_confirmed) AS confirmed,
    confirmed / voyages AS confirmed_share
FROM marked
GROUP BY rule
