SELECT propno FROM proposal_feeds WHERE feed = 'list' AND propno IS NOT NULL
