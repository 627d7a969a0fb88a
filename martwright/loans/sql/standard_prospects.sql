SELECT propno FROM (${current_month_prospects}) WHERE flow = 'standard' AND propno IS NOT NULL
