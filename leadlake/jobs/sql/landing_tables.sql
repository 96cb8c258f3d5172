WITH fields (feed, names) AS (
    VALUES ('leads', ['lead_id', 'created_at', 'channel', 'source', 'campaign']),
        ('messages', ['msg_id', 'lead_id', 'channel', 'msg_ts', 'from_side']),
        ('appointments', ['booking_id', 'lead_id', 'booked_ts', 'status', 'service', 'revenue']),
        ('ads_spend', ['campaign', 'dt', 'spend'])
)
SELECT feed, column_name, count(line) AS row_count, count(f[i]) AS filled_count,
    count(DISTINCT f[i]) AS distinct_count, coalesce(sum(length(f[i])), 0)::bigint AS total_chars
FROM (SELECT feed, unnest(names) AS column_name, generate_subscripts(names, 1) AS i FROM fields)
LEFT JOIN split_lines USING (feed)
GROUP BY feed, column_name
