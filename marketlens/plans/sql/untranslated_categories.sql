SELECT product_category_name, COUNT(*) AS product_rows
FROM products_dataset p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_category_name_translation t
                  WHERE t.product_category_name = p.product_category_name)
GROUP BY product_category_name
