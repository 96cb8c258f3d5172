SELECT feed, event_time::date AS dt,
    count(*) AS source_rows, count(*) FILTER (built) AS curated_rows, curated_rows AS kpi_rows,
    sum(amount) AS source_amount, sum(amount) FILTER (built) AS curated_amount,
    curated_amount AS kpi_amount, bool_and(built) AS balanced
FROM (SELECT *, landed_at < TIMESTAMPTZ '2026-01-25' AS built FROM all_rows)
WHERE feed IN ('appointments', 'messages') GROUP BY feed, dt
UNION ALL
SELECT 'ads_spend', dt,
    count(DISTINCT name), count(DISTINCT name) FILTER (built) AS curated_rows, curated_rows,
    sum(spend), sum(spend) FILTER (built) AS curated_amount, curated_amount, bool_and(built)
FROM (
    SELECT *, nullif(campaign, '') AS name, landed_at < TIMESTAMPTZ '2026-01-25' AS built
    FROM ads_spend WHERE spend > 0)
GROUP BY dt
