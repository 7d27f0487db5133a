-- Declared ports without the placeholders, and whether a placeholder had an alias.
WITH marked AS (
    SELECT rec_id, next_port, previous_port,
        upper(trim(next_port, ' ')) AS next_name,
        upper(trim(previous_port, ' ')) AS previous_name,
        (next_name IN ('TBN', 'N/A', 'TBA', 'TBC')) IS TRUE AS no_next,
        (previous_name IN ('TBN', 'N/A')) IS TRUE AS no_previous
    FROM number_grain_reports
)
SELECT rec_id,
    if(no_next, NULL, next_port) AS next_port,
    if(no_previous, NULL, previous_port) AS previous_port,
    no_next::INTEGER + no_previous::INTEGER AS blanked,
    (no_next AND next_name IN (SELECT name FROM port_aliases)
        OR no_previous AND previous_name IN (SELECT name FROM port_aliases)) IS TRUE AS alias_lost
FROM marked
