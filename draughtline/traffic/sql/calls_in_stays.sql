-- Every located call with the start of the port stay that it belongs to.
WITH spans AS (
    SELECT *, greatest(date_arrive, date_depart) AS span_end
    FROM classify_cargo_calls
    WHERE country IS NOT NULL AND city IS NOT NULL
),
marked AS (
    SELECT *,
        date_arrive <= INTERVAL 24 HOUR + max(span_end) OVER (
            PARTITION BY vessel, country, city ORDER BY date_arrive ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS continues
    FROM spans
)
SELECT *,
    max(if(continues, NULL, date_arrive)) OVER (PARTITION BY vessel, country, city ORDER BY date_arrive) AS stay_start
FROM marked
