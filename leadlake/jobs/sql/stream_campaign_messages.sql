SELECT msg_id, lead_id, msg_ts, created_at IS NOT NULL AS known_lead, campaign,
    if(known_lead, coalesce(source, 'Unknown'), NULL) AS source
FROM t_messages LEFT JOIN first_touches USING (lead_id)
