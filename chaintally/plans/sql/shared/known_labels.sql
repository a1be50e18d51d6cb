SELECT lower(address) AS account, first(label ORDER BY labeled_at DESC, label) AS label
FROM account_labels WHERE label IS NOT NULL GROUP BY 1
