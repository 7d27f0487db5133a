-- A ship number by name, or else by the agents' own id, for each report without a known one.
WITH usual AS (
    SELECT vessel_id, imo
    FROM agent_reports
    SEMI JOIN vessels USING (imo)
    GROUP BY vessel_id, imo
    QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY count(*) DESC, imo) = 1
),
lacking AS (SELECT * FROM number_grain_reports ANTI JOIN vessels USING (imo))
SELECT rec_id, lacking.imo AS reported_imo, coalesce(vessels.imo, usual.imo) AS imo,
    CASE WHEN vessels.imo IS NOT NULL THEN 'NAME' WHEN usual.imo IS NOT NULL THEN 'VESSEL_ID' END AS found_by
FROM lacking
LEFT JOIN vessels ON vessels.vessel = regexp_replace(upper(trim(lacking.vessel, ' ')), '^(MV|M/V) ', '')
LEFT JOIN usual USING (vessel_id)
