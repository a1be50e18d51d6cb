SELECT l.*, e.abi_name, e.entry_name AS event_name, e.params AS fields, u.status, u.items AS params
FROM all_logs l
JOIN event_by_topic e ON l.topic0 = e.sig_hash
JOIN unpacked u ON u.source = 'log' AND u.topics IS NOT DISTINCT FROM l.topics AND u.raw IS NOT DISTINCT FROM l.data
