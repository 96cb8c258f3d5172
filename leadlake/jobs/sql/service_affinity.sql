WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY service) AS size, count(DISTINCT lead_id) OVER () AS everyone
    FROM (SELECT DISTINCT lead_id, service FROM t_appointments WHERE status = 'done')
    WHERE lead_id IS NOT NULL AND service IS NOT NULL
)
SELECT a.service AS service_a, b.service AS service_b, count(*) AS customers,
    count(*) / a.size AS confidence, confidence / (b.size / a.everyone) AS lift
FROM served a JOIN served b ON a.lead_id = b.lead_id AND a.service <> b.service
GROUP BY a.service, b.service, a.size, b.size, a.everyone HAVING count(*) >= 2
