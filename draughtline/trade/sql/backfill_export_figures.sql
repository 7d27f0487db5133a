-- The export figures of four past runs, each against the run before it.
WITH runs (cmdty, date_run, run_before) AS (
    VALUES ('R', TIMESTAMP '2024-07-01', NULL),
        ('R', TIMESTAMP '2024-08-01', TIMESTAMP '2024-07-01'),
        ('R', TIMESTAMP '2024-09-01', TIMESTAMP '2024-08-01'),
        ('C', TIMESTAMP '2024-09-01', NULL)
),
figures AS (
    FROM {{export_figures run_time=2024-07-01 known_before=2024-07-01}}
    UNION ALL FROM {{export_figures run_time=2024-08-01 known_before=2024-08-01}}
    UNION ALL FROM {{export_figures run_time=2024-09-01 known_before=2024-09-01}}
    UNION ALL FROM {{export_figures run_time=2024-09-01 known_before=2024-09-01 commodity=C}}
)
SELECT cmdty, date_run, origin, depart_month,
    coalesce(sum(exported) FILTER (seen = date_run), 0)::DECIMAL(28, 3) AS tonnes,
    coalesce(sum(afloat) FILTER (seen = date_run), 0)::DECIMAL(28, 3) AS open_tonnes,
    if(run_before IS NULL, NULL, tonnes - coalesce(sum(exported) FILTER (seen = run_before), 0))::DECIMAL(28, 3)
        AS revision
FROM runs
JOIN figures USING (cmdty)
WHERE seen <= date_run
GROUP BY cmdty, date_run, run_before, origin, depart_month
