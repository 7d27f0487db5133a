-- The latest statement of each operation.
SELECT imo, operation_date, port, grade, quantity, source_file, archive_time,
    min(archive_time) OVER same_operation AS first_seen, count(*) OVER same_operation AS statements
FROM (SELECT * REPLACE (upper(trim(port, ' ')) AS port) FROM agent_reports)
WHERE imo IS NOT NULL AND operation_date IS NOT NULL AND port IS NOT NULL AND grade IS NOT NULL
WINDOW same_operation AS (PARTITION BY imo, operation_date, port, grade)
QUALIFY row_number() OVER (same_operation ORDER BY archive_time DESC, quantity DESC NULLS LAST, source_file DESC) = 1
