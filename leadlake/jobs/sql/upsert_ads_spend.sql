SELECT campaign, dt,
    first(spend ORDER BY landed_at DESC, spend) AS spend,
    first(spend ORDER BY landed_at, spend) AS first_spend,
    count(DISTINCT landed_at) AS deliveries,
    max(landed_at) AS landed_at
FROM t_spend WHERE campaign IS NOT NULL AND dt IS NOT NULL GROUP BY campaign, dt
