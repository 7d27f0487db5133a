-- Each row's share of its report's quantity. Whole kilos keep the rounding exact.
WITH counted AS (
    SELECT v.*, count(*) OVER (PARTITION BY rec_id) AS shares, quantity,
        abs(quantity::DECIMAL(30, 3) * 1000)::HUGEINT AS kilos
    FROM trim_shuttle_voyages v
    JOIN prepare_reports USING (rec_id)
)
SELECT * EXCLUDE (kilos) REPLACE (
    if(shares = 1, quantity, (sign(quantity) * ((kilos + 500 * shares) // (1000 * shares)))::DECIMAL(18, 3)) AS quantity
)
FROM counted
