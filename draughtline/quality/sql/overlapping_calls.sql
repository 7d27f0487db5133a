-- Ship numbers with simultaneous stays, from all pairs of stays that share an instant.
WITH spans AS (
    SELECT imo, poi, date_arrive AS began, max(date_depart) AS ended
    FROM enrich_port_calls
    WHERE imo IS NOT NULL
    GROUP BY imo, poi, date_arrive
    HAVING ended > began
),
compared AS (
    SELECT imo, a.poi, a.began, count(*) > 1 AS has_company, count(*) FILTER (b.began <= a.began) AS open_at_start
    FROM spans a
    JOIN spans b USING (imo)
    WHERE b.began < a.ended AND a.began < b.ended
    GROUP BY imo, a.poi, a.began
)
SELECT imo, count(*) AS stays, count(*) FILTER (has_company) AS overlapping, max(open_at_start) AS peak,
    first(began ORDER BY open_at_start DESC, began) AS peak_at
FROM compared
GROUP BY imo
HAVING peak > 1
