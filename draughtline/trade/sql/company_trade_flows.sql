-- Each movement's tonnes shared among the pairs of its suppliers and receivers.
WITH pieces AS (
    SELECT rec_id, 'supplier' AS party, unnest(string_split(supplier, ' / ')) AS piece FROM prepare_reports
    UNION ALL SELECT rec_id, 'receiver', unnest(string_split(receiver, ' / ')) FROM prepare_reports
),
parties AS MATERIALIZED (
    SELECT DISTINCT rec_id, party, company
    FROM pieces
    JOIN company_directory
        ON name = regexp_replace(trim(replace(upper(piece), '.', ''), ' '), ' (LTD|SA|CO|COOP|GROUP)\z', '')
),
shares AS (
    SELECT s.company AS supplier, r.company AS receiver, year(date_depart)::INT AS depart_year,
        coalesce(tonnes, 0)::DOUBLE
            / count(*) OVER (PARTITION BY imo, grade, date_depart, poi_depart, date_arrive, poi_arrive) AS share
    FROM cargo_movements m
    LEFT JOIN parties s ON s.rec_id = m.rec_id AND s.party = 'supplier'
    LEFT JOIN parties r ON r.rec_id = m.rec_id AND r.party = 'receiver'
)
SELECT supplier, receiver, depart_year, count(*) AS movements, sum(share) AS tonnes FROM shares GROUP BY ALL
