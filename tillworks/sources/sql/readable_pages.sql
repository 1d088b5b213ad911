-- Each landed page once, with its records if it is valid JSON with a data array.
SELECT *,
    CASE WHEN json_type(page, '$.data') = 'ARRAY' THEN json_extract(page, '$.data[*]') END AS records
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS page FROM feed_pages)
