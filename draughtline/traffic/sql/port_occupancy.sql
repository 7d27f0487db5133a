-- Stays per place and day, from all pairs of stays on that day.
WITH spans AS (
    SELECT vessel, poi, date_arrive AS began, max(date_depart) AS ended
    FROM port_calls
    GROUP BY vessel, poi, date_arrive
    HAVING ended > began
),
pieces AS (
    SELECT vessel, poi, began, midnight::DATE AS stay_date,
        greatest(began, midnight) AS piece_start, least(ended, midnight + INTERVAL 1 DAY) AS piece_end
    FROM (SELECT *, unnest(range(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS midnight FROM spans)
),
compared AS (
    SELECT a.*, count(*) AS open_at_start
    FROM pieces a
    JOIN pieces b USING (poi, stay_date)
    WHERE b.piece_start <= a.piece_start AND a.piece_start < b.piece_end
    GROUP BY ALL
)
SELECT poi, stay_date, count(*) AS stays, sum(epoch(piece_end - piece_start)) / 3600 AS ship_hours,
    max(open_at_start) AS peak
FROM compared
GROUP BY poi, stay_date
