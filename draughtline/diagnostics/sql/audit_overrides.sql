-- Each distinct override with the number of reports it fits, and of faulty voyages it makes.
WITH entered AS (SELECT *, count(*) AS copies FROM voyage_overrides GROUP BY ALL)
SELECT o.*,
    count(rec_id) AS reports,
    count(rec_id) FILTER (
        side IS NULL OR o.poi IS NULL OR r.poi IS NULL
        OR if(side = 'LOAD', o.date_arrive - r.date_depart, r.date_arrive - o.date_depart) IS NULL
    ) AS incomplete,
    count(rec_id) FILTER (
        side = 'LOAD' AND o.date_arrive < r.date_depart OR side = 'DISCHARGE' AND r.date_arrive < o.date_depart
    ) AS backwards
FROM entered o
LEFT JOIN prepare_reports r
    ON r.imo = o.imo AND r.operation_date = o.operation_date AND upper(trim(r.port, ' ')) = upper(trim(o.port, ' '))
GROUP BY ALL
