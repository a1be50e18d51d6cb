SELECT DISTINCT lower(address) AS contract FROM watched_contracts WHERE regexp_full_match(address, '0x[0-9a-fA-F]{40}')
