-- How many loadings find a discharge under each horizon and draught threshold.
WITH grid AS (
    SELECT horizon_days, unnest([4, 8, 12, 16]) AS drop_percent FROM (SELECT unnest([20, 40, 80, 120]) AS horizon_days)
),
loads AS (SELECT rec_id, imo, date_depart AS sailed FROM prepare_reports WHERE side = 'LOAD'),
pairs AS (
    SELECT rec_id, epoch(date_arrive - sailed) / 86400 AS days, dwt, draught_arrive,
        draught_arrive - draught_depart AS fall
    FROM loads
    JOIN classify_cargo_calls USING (imo)
    WHERE unloads_grain AND date_arrive >= sailed + INTERVAL 1 DAY
),
found AS (
    SELECT horizon_days, drop_percent, rec_id, min(days) AS days
    FROM pairs
    JOIN grid ON days <= horizon_days AND if(dwt < 10000, fall >= 0.1, 100 * fall > drop_percent * draught_arrive)
    GROUP BY ALL
)
SELECT horizon_days, drop_percent, (SELECT count(*) FROM loads) AS reports, count(rec_id) AS matched,
    avg(days) AS mean_days
FROM grid
LEFT JOIN found USING (horizon_days, drop_percent)
GROUP BY horizon_days, drop_percent
