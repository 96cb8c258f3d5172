WITH early AS (SELECT * FROM loads WHERE load = 'early'),
added AS (
    SELECT * FROM loadable l
    WHERE load = 'all'
      AND event_time >= ALL (SELECT event_time - INTERVAL 168 HOUR FROM early WHERE feed = l.feed)
      AND NOT EXISTS (
          SELECT 1 FROM early e
          WHERE e.feed = l.feed AND e.c[1] IS NOT DISTINCT FROM l.c[1]
            AND (l.feed <> 'ads_spend' OR e.event_date = l.event_date))
    QUALIFY row_number() OVER (
        PARTITION BY feed, c[1], if(feed = 'ads_spend', event_date, NULL)
        ORDER BY event_time, c[2], c[4], c[5], amount) = 1
)
SELECT feed, event_date, count(*) AS row_count, sum(amount) AS amount
FROM (FROM early UNION ALL BY NAME FROM added) GROUP BY ALL
