-- Each ship's stays in each city.
SELECT vessel, country, city, stay_start, max(span_end) AS stay_end, count(DISTINCT (poi, date_arrive)) AS calls
FROM calls_in_stays
GROUP BY ALL
