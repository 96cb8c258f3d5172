SELECT DISTINCT campaign FROM leads WHERE length(campaign) > 0
