SELECT * FROM latest_delegates
