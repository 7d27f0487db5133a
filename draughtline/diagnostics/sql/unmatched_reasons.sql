-- The first reason that applies to each report without a published voyage.
WITH missing AS (
    SELECT rec_id, side, imo, if(side = 'LOAD', date_depart, date_arrive) AS own_time
    FROM prepare_reports
    ANTI JOIN split_quantity USING (rec_id)
),
pairs AS (
    SELECT rec_id, if(side = 'LOAD', unloads_grain, loads_grain) AS suitable,
        if(
            side = 'LOAD',
            date_arrive BETWEEN own_time AND own_time + INTERVAL 80 DAY,
            date_arrive < own_time AND date_arrive >= own_time - INTERVAL 80 DAY
        ) AS near
    FROM missing
    JOIN classify_cargo_calls USING (imo)
),
seen AS (SELECT rec_id, bool_or(near) AS in_range, bool_or(near AND suitable) AS at_grain_place FROM pairs GROUP BY ALL)
SELECT rec_id, side,
    CASE
        WHEN rec_id IN (SELECT rec_id FROM mark_duplicate_voyages WHERE duplicate) THEN 'DUPLICATE'
        WHEN side IS NULL THEN 'NO DIRECTION'
        WHEN imo IS NULL THEN 'NO IMO'
        WHEN own_time IS NULL THEN 'NO TIME'
        WHEN seen.rec_id IS NULL THEN 'SHIP NOT TRACKED'
        WHEN NOT in_range THEN 'NO CALL IN RANGE'
        WHEN NOT at_grain_place THEN 'NO GRAIN PLACE'
        ELSE 'RULES NOT MET'
    END AS reason
FROM missing
LEFT JOIN seen USING (rec_id)
