-- The reports with a fault, and their faults.
WITH grades AS (SELECT product_code FROM products UNION SELECT crude_code FROM crude_grades),
checked AS (
    SELECT *,
        concat_ws(
            ',',
            if(imo IS NULL, 'NO_IMO', NULL),
            if(upper(trim(direction, ' ')) IN ('LOAD', 'DISCHARGE', 'X'), NULL, 'BAD_DIRECTION'),
            if(grade IN (SELECT * FROM grades), NULL, 'UNKNOWN_GRADE'),
            if(date_arrive IS NULL AND date_depart IS NULL, 'NO_TIMES', NULL),
            if(date_depart < date_arrive, 'NEGATIVE_STAY', NULL)
        ) AS reasons
    FROM agent_reports
)
SELECT * FROM checked WHERE reasons <> ''
