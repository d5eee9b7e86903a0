-- The lines of the standard selection.
SELECT * FROM {{shown}}
WHERE order_date BETWEEN '2024-10-15' AND '2025-09-30'
  AND region IN ('Coast', 'Lakes', 'Pilot''s Isles')
  AND category IN ('Gadgets', 'Homeware', 'Wardrobe')
