-- The rows that stand once reports with more than three are cut at the ship's next loading.
WITH standing AS (
    SELECT *, count(*) OVER (PARTITION BY rec_id) > 3 AS crowded
    FROM (
        SELECT * EXCLUDE (duplicate) FROM mark_duplicate_voyages WHERE NOT duplicate
        UNION ALL SELECT * FROM open_voyages
    )
),
gaps AS (
    SELECT rec_id, lag(date_arrive) OVER (PARTITION BY rec_id ORDER BY date_arrive) AS gap_start, date_arrive AS gap_end
    FROM (SELECT DISTINCT rec_id, date_arrive FROM standing WHERE crowded AND date_arrive IS NOT NULL)
),
cuts AS (
    SELECT rec_id, min(gap_end) AS cut
    FROM gaps
    JOIN prepare_reports USING (rec_id)
    JOIN classify_cargo_calls c USING (imo)
    WHERE draught_rise AND gap_start < c.date_arrive AND c.date_arrive < gap_end
    GROUP BY rec_id
)
SELECT standing.* EXCLUDE (crowded) REPLACE (if(crowded, note || '--REVISED', note) AS note)
FROM standing
LEFT JOIN cuts USING (rec_id)
WHERE cut IS NULL OR date_arrive < cut
