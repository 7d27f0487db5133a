-- The published voyage table for crude oil.
SELECT * FROM {{build_voyages commodity=C}}
