-- Coverage by country and month, by country, and overall.
WITH reports AS (
    SELECT port_country, date_trunc('month', operation_date)::DATE AS operation_month,
        rec_id IN (SELECT rec_id FROM split_quantity) AS published,
        rec_id IN (SELECT rec_id FROM open_voyages) AS under_way
    FROM prepare_reports
)
SELECT CASE grouping(port_country, operation_month) WHEN 0 THEN 'MONTH' WHEN 1 THEN 'COUNTRY' ELSE 'ALL' END AS scope,
    port_country, operation_month,
    count(*) AS count_total,
    count(*) FILTER (published) AS count_matched,
    count(*) FILTER (under_way) AS count_open,
    ((20000 * count_matched + count_total) // (2 * count_total) * 0.0001)::DECIMAL(5, 4) AS coverage
FROM reports
GROUP BY ROLLUP (port_country, operation_month)
HAVING count(*) > 0
