-- The five largest charterers per origin and year.
WITH totals AS (
    SELECT origin, year(date_depart)::INTEGER AS depart_year, upper(trim(charterer, ' ')) AS name,
        count(*) AS movements, coalesce(sum(tonnes), 0)::DECIMAL(28, 3) AS tonnes
    FROM cargo_movements
    WHERE origin IS NOT NULL AND trim(charterer, ' ') <> ''
    GROUP BY ALL
)
SELECT origin, depart_year, (row_number() OVER (market ORDER BY tonnes DESC, name))::INTEGER AS place_no,
    name AS charterer, movements, tonnes, tonnes::DOUBLE / nullif(sum(tonnes) OVER market, 0)::DOUBLE AS share
FROM totals
WINDOW market AS (PARTITION BY origin, depart_year)
QUALIFY place_no <= 5
