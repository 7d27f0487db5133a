-- Monthly and year-to-date exports of each country, without gaps.
WITH exports AS (
    SELECT origin, date_trunc('month', date_depart)::DATE AS depart_month, tonnes
    FROM cargo_movements
    WHERE origin <> destination
),
months AS (SELECT generate_series(min(depart_month), max(depart_month), INTERVAL 1 MONTH) FROM exports),
grid AS (
    SELECT origin, unnest((SELECT * FROM months))::DATE AS depart_month FROM (SELECT DISTINCT origin FROM exports)
),
monthly AS (
    SELECT origin, depart_month, coalesce(sum(tonnes), 0)::DECIMAL(28, 3) AS tonnes
    FROM grid
    LEFT JOIN exports USING (origin, depart_month)
    GROUP BY ALL
),
running AS (
    SELECT *,
        (sum(tonnes) OVER (PARTITION BY origin, year(depart_month) ORDER BY depart_month))::DECIMAL(28, 3) AS ytd_tonnes
    FROM monthly
)
SELECT *, lag(ytd_tonnes, 12) OVER (PARTITION BY origin ORDER BY depart_month) AS prior_ytd_tonnes
FROM running
