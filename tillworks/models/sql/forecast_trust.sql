-- uses: latest_results
-- How far each product's latest forecast can be trusted.
SELECT product_code, run_id, count(ape_pct) AS scored_days,
    {{ sum(ape_pct) / scored_days, 2 }} AS backtest_mape_pct,
    ['HIGH', 'MEDIUM', 'LOW', 'UNRELIABLE'][list_position([sum(ape_pct - 15) <= 0, sum(ape_pct - 30) <= 0,
        sum(ape_pct - 50) <= 0, true], true)] AS forecast_trust
FROM latest_results
GROUP BY product_code, run_id
