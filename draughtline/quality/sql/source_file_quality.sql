-- How new, complete and timely the rows of each spreadsheet are.
WITH marked AS (
    SELECT source_file, r AS whole_row,
        EXISTS (
            SELECT 1 FROM agent_reports e
            WHERE e.archive_time < r.archive_time
              AND e.imo = r.imo AND e.operation_date = r.operation_date AND e.port = r.port AND e.grade = r.grade
        ) AS is_restated,
        imo IS NULL OR poi IS NULL OR date_arrive IS NULL AS is_unlinked,
        archive_time::DATE - operation_date AS lag_days
    FROM agent_reports r
)
SELECT source_file, count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS repeated,
    count(*) FILTER (is_restated) AS restated, count(*) FILTER (is_unlinked) AS unlinked,
    median(lag_days) AS median_lag_days, max(lag_days)::INTEGER AS max_lag_days
FROM marked
GROUP BY source_file
