-- Tonnes per month from each country to each country.
WITH flows AS (
    SELECT date_trunc('month', date_depart)::DATE AS depart_month, origin, destination,
        count(*) AS movements, count(DISTINCT imo) AS ships, coalesce(sum(tonnes), 0)::DECIMAL(28, 3) AS tonnes
    FROM cargo_movements
    WHERE origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY ALL
)
SELECT *, tonnes::DOUBLE / nullif(sum(tonnes) OVER (PARTITION BY depart_month, origin), 0)::DOUBLE AS origin_share
FROM flows
