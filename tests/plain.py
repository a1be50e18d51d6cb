"""Row-by-row Python reference implementations of the Spark jobs that decode calls and verify claims."""

import re

import pyarrow.parquet as pq

from chaintally.functions.keccak import keccak256
from tests.airdrop import CLAIM, RELAY_SELECTOR, ROOT_CHANGED
from tests.chain import MAX_UINT256, word


def table(data_dir, name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def hex_bytes(text) -> bytes | None:
    return (
        bytes.fromhex(text[2:])
        if re.fullmatch("0x([0-9a-fA-F]{2})*", text or "")
        else None
    )


def abi_decode(types, data: bytes) -> list[str] | None:
    """Decode ABI values as strings, or return None if any value extends past the end of the data."""

    def read_bytes(start, size=32):
        if start + size > len(data):
            raise IndexError
        return data[start : start + size]

    def decode_value(index, kind):
        head = read_bytes(32 * index)
        head_int = int.from_bytes(head)
        if kind not in ("string", "bytes", "bytes32[]"):
            text_by_kind = {
                "address": "0x" + head[12:].hex(),
                "bytes32": "0x" + head.hex(),
                "bool": str(head_int > 0).lower(),
            }
            return text_by_kind.get(kind, str(head_int))
        tail = read_bytes(
            head_int + 32,
            int.from_bytes(read_bytes(head_int)) * (32 if kind == "bytes32[]" else 1),
        )
        words = ",".join(
            "0x" + tail[offset : offset + 32].hex()
            for offset in range(0, len(tail), 32)
        )
        return {
            "string": tail.decode(errors="replace"),
            "bytes": "0x" + tail.hex(),
            "bytes32[]": words,
        }[kind]

    try:
        return [decode_value(*index_and_kind) for index_and_kind in enumerate(types)]
    except IndexError:
        return None


def wrapped_calls(data_dir) -> list[tuple]:
    entries = sorted(
        table(data_dir, "abi_entries"), key=lambda entry: -entry["entry_id"]
    )
    functions = {
        e["sig_hash"]: (e["entry_name"], [param["type"] for param in e["params"]])
        for e in entries
    }
    functions[RELAY_SELECTOR], rows = ("relay", ["address", "bytes"]), []
    columns = ("block_number", "transaction_hash", "to_address", "input")
    for *tx_key, target, input_hex in {
        tuple(map(row.get, columns)) for row in table(data_dir, "airdrop_transactions")
    }:
        call_path = [target]
        while True:
            (name, types), calldata = functions.get(
                (input_hex or "")[:10].lower(), (None, None)
            ), hex_bytes(input_hex)
            args = abi_decode(types, calldata[4:]) if name and calldata else None
            status = (
                "unknown"
                if not name
                else (
                    "bad_hex"
                    if not calldata
                    else "short_data" if args is None else "ok"
                )
            )
            rows.append(
                (
                    *tx_key,
                    len(call_path) - 1,
                    call_path[-1],
                    call_path,
                    name,
                    status,
                    args,
                )
            )
            if (name, status) != ("relay", "ok"):
                break
            call_path = [*call_path, args[0]]
            input_hex = args[1]
    return rows


def _airdrop_events(data_dir):
    """Yield decodable claim and root-change logs in chain order, with their topics and data as bytes."""
    logs_by_position = {
        (row["block_number"], row["log_index"]): row
        for row in table(data_dir, "airdrop_logs")
    }
    for _, row in sorted(logs_by_position.items()):
        sig_hash, *topics = row["topics"] or [None]
        topics, data = [hex_bytes(topic) or b"" for topic in topics], hex_bytes(
            row["data"]
        ) or b""
        topic_layout = sig_hash, list(map(len, topics))
        if (
            topic_layout in ((CLAIM.sig_hash, [32]), (ROOT_CHANGED.sig_hash, []))
            and len(data) >= 32
        ):
            yield row, topics, data[:32]


def compute_merkle_root_and_index(account, amount, proof) -> tuple[str, str]:
    node = keccak256(bytes.fromhex(account[2:] + word(int(amount))))
    index = 0
    for sibling in filter(None, map(hex_bytes, proof.split(","))):
        node, index = keccak256(b"".join(sorted([node, sibling]))), 2 * index + (
            node > sibling
        )
    return "0x" + node.hex(), str(index)


def verified_claims(data_dir) -> tuple[list[tuple], dict[str, list[str]]]:
    """Return the claims with their verification status and each contract's Merkle roots, both in chain order."""
    claim_calls = (
        row for row in wrapped_calls(data_dir) if row[5:7] == ("claimTokens", "ok")
    )
    call_args = {(row[0], row[1], row[3]): row[7] for row in claim_calls}
    rows = []
    roots = {}
    for row, topics, data in _airdrop_events(data_dir):
        contract = row["address"].lower()
        if not topics:
            roots.setdefault(contract, []).append("0x" + data.hex())
            continue
        claimant = "0x" + topics[0][12:].hex()
        paid_amount = str(int.from_bytes(data))
        root_history = roots.get(contract, [None])
        claimed_amount, _, proof = call_args.get(
            (row["block_number"], row["transaction_hash"], contract), [None] * 3
        )
        computed_root, index = (
            compute_merkle_root_and_index(claimant, claimed_amount, proof)
            if claimed_amount
            else (None, None)
        )
        if None in (computed_root, root_history[-1]):
            status, index = "unknown", None
        elif computed_root == root_history[-1]:
            status = "valid" if claimed_amount == paid_amount else "wrongly_paid"
        else:
            status, index = (
                ("outdated", index)
                if computed_root in root_history
                else ("forged", None)
            )
        log_key = (
            row["block_number"],
            row["log_index"],
            row["transaction_hash"],
            contract,
        )
        rows.append(
            (
                *log_key,
                claimant,
                paid_amount,
                claimed_amount,
                computed_root,
                root_history[-1],
                status,
                index,
            )
        )
    return rows, roots


def claimed_indexes(data_dir) -> list[tuple]:
    (claims, roots), rows = verified_claims(data_dir), []
    for contract, root in {
        (contract, root)
        for contract, root_history in roots.items()
        for root in root_history
    }:
        root_claims = [
            row
            for row in claims
            if (row[3], row[8]) == (contract, root)
            and row[9] in ("valid", "wrongly_paid")
        ]
        first_claims = {
            int(row[10]): (row[4], row[5], row[0]) for row in reversed(root_claims)
        }
        boundaries = [-1, *sorted(first_claims), MAX_UINT256 + 1]
        ranges = [(index, index, claim) for index, claim in first_claims.items()]
        ranges += [
            (low + 1, high - 1, (None,) * 3)
            for low, high in zip(boundaries, boundaries[1:])
            if high > low + 1
        ]
        is_current = root == roots[contract][-1]
        rows += [
            (contract, root, str(low), str(high), any(claim), is_current, *claim)
            for low, high, claim in ranges
        ]
    return rows
