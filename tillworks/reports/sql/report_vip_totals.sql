-- uses: rfm
-- The VIPs, their revenue, and the customers at risk.
SELECT count(*) FILTER (is_vip) AS vip_count, sum(if(is_vip, total_revenue, NULL)) AS vip_revenue,
    count(*) FILTER (segment = 'AT_RISK') AS at_risk_count
FROM rfm
