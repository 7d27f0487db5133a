-- Ship numbers connected through shared names and ids. Each takes on its neighbours' lowest label until none falls.
WITH RECURSIVE marks AS (
    SELECT imo, 'id ' || vessel_id AS mark FROM agent_reports
    UNION SELECT imo, 'name ' || nullif(upper(trim(vessel, ' ')), '') FROM agent_reports
),
links AS (SELECT DISTINCT a.imo, b.imo AS other FROM marks a JOIN marks b USING (mark) WHERE a.imo <> b.imo),
ships AS (SELECT imo, count(*) AS reports FROM agent_reports WHERE imo IS NOT NULL GROUP BY imo),
reached (imo, label) AS (
    SELECT imo, imo FROM ships
    UNION SELECT other, label FROM reached JOIN links USING (imo) WHERE label < other
)
SELECT imo, reports, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    first(imo) OVER (PARTITION BY group_id ORDER BY reports DESC, imo) AS main_imo
FROM ships
JOIN (SELECT imo, min(label) AS group_id FROM reached GROUP BY imo) USING (imo)
