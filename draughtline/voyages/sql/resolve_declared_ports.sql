-- The places that each report's declared port may mean.
WITH named AS (
    SELECT rec_id, side, upper(trim(if(side = 'LOAD', next_port, previous_port), ' ')) AS declared_name
    FROM prepare_reports
    WHERE side IS NOT NULL
)
SELECT named.*, country_un AS country, code_un AS city, region
FROM named
LEFT JOIN port_aliases ON name = declared_name
LEFT JOIN countries ON un_code = country_un
