SELECT campaign, NULL::text AS channel, spend AS spend_amount, NULL::text AS currency,
    dt::timestamptz AS spend_date_ts, dt AS spend_date
FROM ads_spend WHERE spend > 0
