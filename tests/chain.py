"""Test row builders and a pure-Python ABI encoder. All addresses and hashes are synthetic."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintally.abi import TOKEN_EVENTS, AbiCatalog, Entry, Param
from chaintally.schemas import INPUT_SCHEMAS, ZERO_ADDRESS

ZERO = ZERO_ADDRESS
A, B, C, TOKEN = ("0x" + digit * 40 for digit in "abcd")
FEBRUARY = 1706745600
MAX_UINT256 = 2**256 - 1
TRANSFER = TOKEN_EVENTS["Transfer"]

_MORE_ENTRIES = [
    ("token", "view", "balanceOf", "address account", "uint256"),
    ("token", "view", "getVotes", "address account", "uint256"),
    ("token", "view", "nonces", "address owner", "uint256"),
    ("token", "view", "totalSupply", "", "uint256"),
    ("token", "view", "name", "", "string"),
    (
        "token",
        "view",
        "checkpoints",
        "address account, uint32 pos",
        "uint32 fromBlock, uint224 votes",
    ),
    ("token", "write", "transfer", "address recipient, uint256 amount", "bool"),
    (
        "token",
        "write",
        "claimTokens",
        "uint256 amount, address delegate, bytes32[] merkleProof",
        "",
    ),
    (
        "token",
        "write",
        "permit",
        "address, address, uint256, uint256, uint8, bytes32, bytes32",
        "",
    ),
    (
        "token",
        "write",
        "delegateBySig",
        "address, uint256 nonce, uint256, uint8, bytes32, bytes32",
        "",
    ),
    (
        "collectible",
        "event",
        "Transfer",
        "address from indexed, address to indexed, uint256 tokenID indexed",
        "",
    ),
    (
        "diary",
        "event",
        "Noted",
        "string tag indexed, string text, uint8 mood, bool open, bytes32[] _links",
        "",
    ),
    (
        "diary",
        "event",
        "Stamped",
        "uint32 timestamp, uint224 blockNumber, address contract indexed",
        "",
    ),
    ("diary", "event", "Closed", "", ""),
    (
        "diary",
        "write",
        "note",
        "string tag, bytes32[] links, uint8 mood, bool open, string text",
        "bytes32[], string",
    ),
    ("diary", "write", "transfer", "address recipient", ""),
]


def params(declaration: str) -> list[Param]:
    """Parse a parameter list such as `address to indexed, uint256 value`."""
    parts = [item.split() for item in declaration.split(",") if item]
    return [
        Param("".join(tokens[1:2]), tokens[0], "indexed" in tokens) for tokens in parts
    ]


CATALOG = AbiCatalog(
    [
        *TOKEN_EVENTS.values(),
        *(
            Entry.declare(
                entry_id, abi_name, kind, name, params(inputs), params(outputs)
            )
            for entry_id, (abi_name, kind, name, inputs, outputs) in enumerate(
                _MORE_ENTRIES, len(TOKEN_EVENTS)
            )
        ),
    ]
)


def address(number: int) -> str:
    return f"0x{number:040x}"


def digest(number: int) -> str:
    return f"0x{number:064x}"


def utc_datetime(second: int) -> datetime:
    return datetime.fromtimestamp(second, UTC)


def word(value) -> str:
    return f"{int(value, 16) if isinstance(value, str) else value:064x}"


def abi_encode(types, values) -> str:
    """ABI-encode Python values as hex without the `0x` prefix."""
    head, tail = "", ""
    for abi_type, value in zip(types, values, strict=True):
        if abi_type not in ("string", "bytes", "bytes32[]"):
            head += word(value)
            continue
        head += word(32 * len(types) + len(tail) // 2)
        if abi_type in ("string", "bytes"):
            raw_bytes = value.encode() if isinstance(value, str) else value
            tail += (
                word(len(raw_bytes)) + raw_bytes.hex() + "00" * (-len(raw_bytes) % 32)
            )
        else:
            tail += word(len(value)) + "".join(map(word, value))
    return head + tail


def text_form(value) -> str:
    if isinstance(value, bool):
        return str(value).lower()
    return ",".join(value) if isinstance(value, list) else str(value)


def log(event: Entry, *values, contract: str = TOKEN) -> dict:
    """Build the address, topics and data fields of an event log."""
    pairs = list(zip(event.params, values, strict=True))
    non_indexed = [(param.type, value) for param, value in pairs if not param.indexed]
    topics = [event.sig_hash] + [
        "0x" + word(value) for param, value in pairs if param.indexed
    ]
    return {
        "address": contract,
        "topics": topics,
        "data": "0x"
        + abi_encode([t for t, _ in non_indexed], [v for _, v in non_indexed]),
    }


def raw_log(
    log_fields: dict,
    block: int,
    index: int = 0,
    second: int | None = None,
    transaction: int = 0,
) -> dict:
    """Build a row of the flat log export."""
    return log_fields | {
        "block_number": block,
        "block_hash": digest(block),
        "block_timestamp": FEBRUARY + block if second is None else second,
        "transaction_hash": digest(transaction),
        "log_index": index,
        "transaction_index": transaction,
    }


def delivery(
    delivery_id: int, height: int, logs=(), network: str = "mainnet", fork: int = 0
) -> dict:
    """Build a block feed row with a nested header, transactions and logs."""
    nested_logs = logs and [
        log_fields
        | {
            "transactionHash": digest(index // 2),
            "logIndex": index,
            "transactionIndex": index // 2,
        }
        for index, log_fields in enumerate(logs)
    ]
    return {
        "delivery_id": delivery_id,
        "network": network,
        "header": {
            "number": height,
            "hash": digest(height * 10 + fork),
            "timestamp": FEBRUARY + height,
        },
        "transactions": [{"from": A, "to": TOKEN, "hash": digest(0), "sighash": None}],
        "logs": nested_logs,
    }


def stored(
    event_name: str,
    *values,
    block: int,
    index: int = 0,
    second=None,
    sign: int = 1,
    contract=TOKEN,
) -> dict:
    """Build a signed changelog row for a token event."""
    columns = zip(TOKEN_EVENTS[event_name].columns, values, strict=True)
    return {
        "event_name": event_name,
        "block_number": block,
        "transaction_hash": digest(0),
        "contract": contract,
        "log_index": index,
        "block_time": utc_datetime(FEBRUARY + block if second is None else second),
        **{name: None if value is None else str(value) for name, value in columns},
        "sign": sign,
    }


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows):
    """Create a DataFrame from dicts or tuples. `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def transfers(spark, records):
    """Create a DataFrame of live transfers from (sender, receiver, value) tuples, one per block."""
    rows = [
        stored("Transfer", *record, block=block) for block, record in enumerate(records)
    ]
    return make_df(spark, "evt_transfer", rows).drop("sign")


def catalog_rows(catalog: AbiCatalog = CATALOG) -> list[dict]:
    return [
        vars(entry)
        | {
            "entry_name": entry.name,
            "signature": f"{entry.name}({','.join(entry.param_types)})",
        }
        | {
            field: [vars(param) for param in getattr(entry, field)]
            for field in ("params", "results")
        }
        for entry in catalog.entries
    ]


def write_dataset(dataset_dir, **tables) -> str:
    """Write a Parquet dataset with the test ABI catalog. Omitted tables are written empty."""
    tables.setdefault("abi_entries", catalog_rows())
    for name in INPUT_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), f"{dataset_dir}/{name}.parquet"
        )
    return str(dataset_dir)
