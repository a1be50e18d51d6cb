SELECT t.*, claimant, claimed_at
FROM first_claims c JOIN transfers t ON t.contract = c.contract AND t.from_address = c.claimant
WHERE t.to_address <> c.claimant AND t.value <> '0' AND (t.block_number, t.log_index) > (c.block_number, c.log_index)
