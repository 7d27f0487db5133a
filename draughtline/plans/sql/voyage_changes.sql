-- The voyages whose rows or tonnes differ from those of the run a month earlier.
WITH both_runs AS (
    SELECT *, false AS later FROM {{build_voyages run_time=2024-12-01 known_before=2024-12-01}}
    UNION ALL
    SELECT *, true FROM {{build_voyages}}
),
compared AS (
    SELECT imo, grade, date_depart, poi_depart, date_arrive, poi_arrive,
        count(*) FILTER (NOT later) AS rows_before,
        count(*) FILTER (later) AS rows_after,
        coalesce(sum(quantity) FILTER (NOT later), 0)::DECIMAL(28, 3) AS tonnes_before,
        coalesce(sum(quantity) FILTER (later), 0)::DECIMAL(28, 3) AS tonnes_after
    FROM both_runs
    GROUP BY ALL
)
SELECT imo, grade, date_depart, poi_depart, date_arrive, poi_arrive,
    CASE WHEN rows_before = 0 THEN 'ADDED' WHEN rows_after = 0 THEN 'REMOVED' ELSE 'CHANGED' END AS change_kind,
    rows_before, rows_after, tonnes_before, tonnes_after
FROM compared
WHERE rows_before <> rows_after OR tonnes_before <> tonnes_after
