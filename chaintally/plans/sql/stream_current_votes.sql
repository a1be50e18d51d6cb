SELECT * FROM latest_votes
