-- uses: page_records
-- The customer row of every delivery of a customer.
SELECT page_id, record_no, code AS customer_id,
    nullif(trim(record ->> 'name', spaces), '') AS customer_name,
    nullif(trim(record ->> 'contactNumber', spaces), '') AS phone,
    nullif(trim(record ->> 'address', spaces), '') AS address,
    if((record ->> 'type') = '1', 'company', 'individual') AS customer_type,
    try_cast(regexp_extract(trim(record ->> 'createdDate', spaces), feed_time) AS TIMESTAMP)::DATE AS first_order_date
FROM page_records
WHERE entity_name = 'customers' AND code IS NOT NULL
