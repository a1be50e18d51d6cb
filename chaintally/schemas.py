"""Input table schemas and the columns common to all event tables."""

ZERO_ADDRESS = "0x" + "0" * 40

ENVELOPE_TYPES = {
    "block_number": "bigint",
    "transaction_hash": "string",
    "contract": "string",
    "log_index": "int",
    "block_time": "timestamp",
}
ENVELOPE = tuple(ENVELOPE_TYPES)
ENVELOPE_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in ENVELOPE_TYPES.items()
)

NESTED_LOGS_TYPE = (
    "array<struct<address: string, topics: array<string>, data: string, "
    "transactionHash: string, logIndex: int, transactionIndex: int>>"
)
BLOCK_SCHEMA = f"""
    delivery_id bigint, network string,
    header struct<number: bigint, hash: string, timestamp: bigint>,
    transactions array<struct<`from`: string, `to`: string, hash: string, sighash: string>>,
    logs {NESTED_LOGS_TYPE}"""

INPUT_SCHEMAS = {
    "block_feed": BLOCK_SCHEMA,
    "raw_logs": """
        block_number bigint, block_hash string, block_timestamp bigint, address string,
        topics array<string>, data string, transaction_hash string, log_index int, transaction_index int""",
    "raw_transactions": """
        transaction_hash string, block_number bigint, transaction_index int,
        from_address string, to_address string, sighash string, input string""",
    "evt_transfer": f"{ENVELOPE_SCHEMA}, from_address string, to_address string, value string, sign tinyint",
    "evt_other": f"""
        {ENVELOPE_SCHEMA}, event_name string, owner string, spender string, value string,
        claimant string, amount string, delegator string, from_delegate string, to_delegate string,
        delegate string, previous_balance string, new_balance string, merkle_root string,
        previous_owner string, new_owner string, sign tinyint""",
    "contract_calls": """
        call_id bigint, contract string, block_number bigint, function_name string,
        args array<string>, output string""",
    "state_probes": "probe_id bigint, contract string, account string, block_number bigint",
    "json_transfers": "line_id bigint, payload string",
    "account_labels": "address string, label string, labeled_at timestamp",
    "abi_entries": """
        entry_id bigint, abi_name string, kind string, entry_name string, signature string, sig_hash string,
        params array<struct<name: string, type: string, indexed: boolean>>,
        results array<struct<name: string, type: string>>""",
    "watched_contracts": "address string, note string",
    "sync_status": """
        stream_id string, commit_seq bigint, block_number bigint, block_hash string, block_timestamp bigint""",
}
# A later export covering other tokens' airdrops and their related contracts.
INPUT_SCHEMAS |= {
    "airdrop_logs": INPUT_SCHEMAS["raw_logs"],
    "airdrop_transactions": INPUT_SCHEMAS["raw_transactions"],
}
