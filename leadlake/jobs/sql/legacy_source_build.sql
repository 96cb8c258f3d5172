SELECT feed, dt, count(*) AS row_count, count(DISTINCT plain[1]) AS distinct_ids,
    sum(amount) AS amount
FROM delimited GROUP BY ALL
