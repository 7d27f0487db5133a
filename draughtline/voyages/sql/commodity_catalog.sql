-- Products with their commodity, and the crude grades that certainly aren't products.
SELECT cmdty, cd_report, product_code AS code
FROM products
LEFT JOIN commodities USING (cd_report)
UNION
SELECT 'C', 'CRUDE', crude_code
FROM crude_grades
WHERE crude_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products WHERE product_code = crude_code OR product_code IS NULL)
