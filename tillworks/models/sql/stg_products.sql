-- The cleaned catalogue.
SELECT product_code, product_name, ifnull(COLUMNS('category_l[12]'), 'Chưa phân loại'),
    ifnull(brand, 'Không rõ') AS brand, ifnull(unit, 'cái') AS unit, cost_price, list_price,
    if(list_price > 0, {{ 100 * (list_price::DECIMAL(38,2) - cost_price) / list_price::DECIMAL(38,2), 2 }},
        0) AS catalog_margin_pct,
    is_active IS NOT FALSE AS is_active, supplier_code, ingested_at
FROM raw_products
