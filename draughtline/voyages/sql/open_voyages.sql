-- Recent loadings without a voyage whose ship has left at most one place since.
SELECT rec_id, date_depart, poi AS poi_depart, NULL::TIMESTAMP AS date_arrive, NULL::BIGINT AS poi_arrive,
    'OPEN VOYAGE' AS note
FROM prepare_reports r
WHERE side = 'LOAD'
  AND date_depart >= (TIMESTAMP '$run_time')::DATE - 45
  AND rec_id NOT IN (SELECT rec_id FROM mark_duplicate_voyages WHERE NOT duplicate)
  AND (SELECT count(*) FROM enrich_port_calls c WHERE c.imo = r.imo AND c.date_depart >= r.date_depart) < 2
