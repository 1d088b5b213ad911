-- uses: page_records
-- The catalogue row of every delivery of a product.
SELECT page_id, record_no, code AS product_code,
    nullif(trim(record ->> 'name', spaces), '') AS product_name,
    levels[1] AS category_l1, levels[2] AS category_l2,
    nullif(trim(record ->> 'tradeMarkName', spaces), '') AS brand,
    coalesce(nullif(trim(record ->> 'unit', spaces), ''), 'cái') AS unit,
    coalesce(base, 0) AS cost_price,
    CASE WHEN base IS NOT NULL THEN coalesce(nullif(template, 0), base) END AS list_price,
    NULL::VARCHAR AS supplier_code,
    NOT json_exists(record, '$.isActive') OR coalesce((record ->> 'isActive') = 'true', false) AS is_active
FROM (
    SELECT *, (record ->> 'basePrice')::DECIMAL(15,2) AS base,
        (record ->> 'orderTemplate')::DECIMAL(15,2) AS template,
        [level FOR level IN [trim(piece, spaces)
            FOR piece IN string_split(record ->> 'categoryName', '>')] IF level != ''] AS levels
    FROM page_records
    WHERE entity_name = 'products' AND code IS NOT NULL
)
