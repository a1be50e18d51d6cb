SELECT contract, week,
       IF(from_address = '0x' || repeat('0', 40), 'zero_address', coalesce(s.label, 'unlabelled')) AS from_label,
       IF(to_address = '0x' || repeat('0', 40), 'zero_address', coalesce(r.label, 'unlabelled')) AS to_label,
       count(*) AS transfers, sum(amount)::VARCHAR AS volume
FROM transfers LEFT JOIN known_labels s ON s.account = from_address LEFT JOIN known_labels r ON r.account = to_address
GROUP BY ALL
