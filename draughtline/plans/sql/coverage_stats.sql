-- The share of reports that were published. Whole numbers keep the rounding exact.
SELECT TIMESTAMP '$run_time' AS date_run,
    count(*) AS count_total,
    count(*) FILTER (rec_id IN (SELECT rec_id FROM split_quantity)) AS count_matched,
    ((20000 * count_matched + count_total) // nullif(2 * count_total, 0) * 0.0001)::DECIMAL(5, 4) AS coverage
FROM prepare_reports
