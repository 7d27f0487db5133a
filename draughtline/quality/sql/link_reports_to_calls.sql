-- The nearest call in the same country for each report that fits no call exactly.
WITH loose AS (
    SELECT rec_id, imo, port_country, coalesce(date_arrive, operation_date + INTERVAL 12 HOUR) AS own_time
    FROM number_grain_reports
    ANTI JOIN enrich_port_calls USING (imo, poi, date_arrive)
)
SELECT rec_id, poi AS call_poi, date_arrive AS call_arrive, epoch(date_arrive - own_time) / 3600 AS offset_hours
FROM loose
LEFT JOIN enrich_port_calls c
    ON c.imo = loose.imo AND lo_country_code = port_country
    AND date_arrive BETWEEN own_time - INTERVAL 72 HOUR AND own_time + INTERVAL 72 HOUR
QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY abs(offset_hours), date_arrive, poi) = 1
