-- The best version of each call.
SELECT *, count(*) OVER same_call AS versions
FROM port_calls
WINDOW same_call AS (PARTITION BY vessel, poi, date_arrive)
QUALIFY row_number() OVER (
    same_call ORDER BY date_depart DESC NULLS LAST, draught_depart DESC NULLS LAST, draught_arrive DESC NULLS LAST
) = 1
