WITH RECURSIVE members AS (
    SELECT DISTINCT lead_id, channel FROM t_messages
    WHERE lead_id IS NOT NULL AND regexp_full_match(channel, '[0-9]+')
),
-- Each lead keeps taking the smallest label among the conversations that it is in.
labels (lead_id, cluster_id) USING KEY (lead_id) AS (
    SELECT DISTINCT lead_id, lead_id FROM members
    UNION ALL
    SELECT m.lead_id, min(offer.label)
    FROM (
        SELECT channel, min(cluster_id) AS label FROM labels JOIN members USING (lead_id)
        GROUP BY channel
    ) offer
    JOIN members m USING (channel)
    JOIN recurring.labels held ON held.lead_id = m.lead_id AND offer.label < held.cluster_id
    GROUP BY m.lead_id
)
SELECT lead_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
