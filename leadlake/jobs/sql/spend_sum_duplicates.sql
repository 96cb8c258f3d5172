SELECT campaign, dt, sum(spend) AS spend, count(*) AS report_count
FROM t_spend WHERE dt IS NOT NULL GROUP BY ALL
