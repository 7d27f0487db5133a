-- Every supplier and receiver name, followed to its company by comparing all pairs of names.
WITH RECURSIVE written AS (
    SELECT regexp_replace(trim(replace(upper(piece), '.', ''), ' '), ' (LTD|SA|CO|COOP|GROUP)\z', '') AS name
    FROM (
        SELECT unnest(string_split(supplier, ' / ')) AS piece FROM agent_reports
        UNION ALL SELECT unnest(string_split(receiver, ' / ')) FROM agent_reports
    )
),
spellings AS MATERIALIZED (
    SELECT name, count(*) AS mentions FROM written WHERE name <> '' GROUP BY name
),
-- DuckDB counts edits in bytes, so the texts are compared as lists of characters instead.
letters AS MATERIALIZED (SELECT *, string_split(name, '') AS chars, length(name) AS size FROM spellings),
parents AS MATERIALIZED (
    SELECT a.name, first(b.name ORDER BY b.mentions DESC, b.name) AS parent
    FROM letters a
    JOIN letters b ON b.mentions >= 2 * a.mentions AND abs(a.size - b.size) <= 1
    WHERE CASE WHEN levenshtein(a.name, b.name) <= 4 THEN list_bool_or(list_transform(
        range(least(a.size, b.size) + 1),
        lambda i: a.chars[1:i] = b.chars[1:i]
            AND a.chars[i + 1 + (a.size >= b.size)::INT:] = b.chars[i + 1 + (b.size >= a.size)::INT:]
    )) END
    GROUP BY a.name
),
chains (name, company) AS (
    SELECT name, name FROM spellings ANTI JOIN parents USING (name)
    UNION ALL SELECT parents.name, company FROM chains JOIN parents ON parent = chains.name
)
SELECT name, mentions, company FROM spellings JOIN chains USING (name)
