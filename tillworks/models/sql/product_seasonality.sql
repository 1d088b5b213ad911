-- uses: demand_history
-- Each product's seasonal index and yearly growth per month. Two years hold two changes at most,
-- whose mean is taken as one exact fraction.
WITH months AS (
    SELECT product_code, month, year, count(*) AS days, (sum(qty_sold) * 100)::HUGEINT AS cents,
        nullif(lag(cents) OVER (PARTITION BY product_code, month ORDER BY year), 0) AS base
    FROM demand_history WHERE ds >= DATE '2026-06-30' - 730
    GROUP BY product_code, month, year
), totals AS (
    SELECT product_code, month, sum(days) AS days, sum(cents) AS cents, count(*)::INT AS years_observed,
        sum(sum(days)) OVER (PARTITION BY product_code) AS all_days,
        sum(sum(cents)) OVER (PARTITION BY product_code) AS all_cents,
        arg_min(cents - base, year) AS first_change, arg_min(base, year) AS first_base,
        arg_max(cents - base, year) AS last_change, arg_max(base, year) AS last_base
    FROM months GROUP BY product_code, month
)
SELECT product_code, month,
    concat('Tháng ', month, MAP {2: ' (Tết)', 6: ' (Hè)', 7: ' (Hè)', 12: ' (Cuối năm)'}[month]) AS month_label,
    {{ cents / (100 * days), 2 }} AS avg_qty_in_month,
    {{ all_cents / (100 * all_days), 2 }} AS avg_qty_overall,
    ifnull({{ cents * all_days / (all_cents * days), 2 }}, 1) AS seasonal_index,
    ['OFF_SEASON', 'LOW', 'NORMAL', 'HIGH', 'PEAK'][1 + (seasonal_index >= 0.5)::INT + (seasonal_index >= 0.8)::INT
        + (seasonal_index >= 1.2)::INT + (seasonal_index >= 1.5)::INT] AS season_status,
    years_observed,
    ifnull({{ 50 * (first_change * last_base + last_change * first_base) / (first_base * last_base), 2 }}, 0)
        AS avg_yoy_growth_pct
FROM totals
