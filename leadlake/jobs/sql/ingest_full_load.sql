SELECT feed, y, m, d, count(*) AS row_count, sum(amount) AS amount FROM loaded GROUP BY ALL
