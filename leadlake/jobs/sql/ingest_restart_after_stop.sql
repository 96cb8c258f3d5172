SELECT feed, event_date, count(*) AS row_count, sum(amount) AS amount FROM appended GROUP BY ALL
