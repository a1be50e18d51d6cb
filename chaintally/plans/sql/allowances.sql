SELECT * FROM latest_approvals
