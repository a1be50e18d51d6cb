SELECT contract, delegate AS account, votes, block_number FROM latest_votes
