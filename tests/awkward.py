"""A small synthetic test dataset with a high rate of edge cases.

Low-cardinality accounts, blocks and values cause frequent collisions. Timestamps do not follow block order,
reorgs are up to thousands of blocks deep, and a fraction of the hex and JSON is deliberately corrupted.
"""

import json
import random

from chaintally.abi import TOKEN_EVENTS
from tests import chain
from tests.airdrop import random_airdrops
from tests.chain import CATALOG, FEBRUARY, MAX_UINT256, ZERO, address, digest
from tests.nested import LAUNCH_EVENTS, random_log

DAY = 86400
CONTRACTS = [address(0xC0 + number) for number in range(3)]
ACCOUNTS = [ZERO, CONTRACTS[0], *(address(0xA0 + number) for number in range(9))]
VALUES = [
    0,
    1,
    5,
    5,
    5,
    40,
    2**64 - 1,
    2**64,
    10**26 - 1,
    10**26,
    10**38,
    10**52 - 1,
    10**52,
    2**255,
    MAX_UINT256,
]
BLOCKS = [0, 7, 4095, 4096, 4097, 8191, 8192, 50_000, 2**20, 3_000_000, 2**32 - 1]
SECONDS = [
    FEBRUARY + days * DAY + offset
    for days in (-70, -1, 0, 1, 2, 7, 29, 65)
    for offset in (-1, 0, 1, 40_000)
]
TEXTS = ["", "plain", "größe ゾ 🪙", "x" * 32, "a,b\n" * 20]
BROKEN_UTF8 = [b"\xff\xfeab", b"a\xf0\x9f", b"\xed\xa0\x80\xc0\xaf"]
RAW_TIMESTAMPS = [
    *(
        1704067200,
        "1704067200",
        "999999999",
        "99999999",
        "17040672000",
        1704067200.5,
        "1704067200\n",
        " 1704067200",
    ),
    *(
        "2024-02-29T23:59:59Z",
        "2024-03-01 00:30:00+01:00",
        "2023-12-31T20:00:00.999999999999-11:30",
    ),
    *(
        "1969-12-31T23:59:59.5",
        "2023-02-29T10:00:00Z",
        "2024-13-01 00:00:00",
        "2024-01-01T25:00:00",
    ),
    *(
        "2024-01-01T10:00:61",
        "2024-01-01",
        "2024-01-01t10:00:00",
        "2024-01-01T10:00:00+0100",
        "",
        None,
        [1],
        True,
    ),
]


class _EdgeCaseGenerator(random.Random):
    def rarely(self, probability: float = 0.1) -> bool:
        return self.random() < probability

    def any_case(self, hex_text: str) -> str:
        return "0x" + hex_text[2:].upper() if self.rarely(0.2) else hex_text

    def value(self, param, texts=TEXTS):
        if param.type == "bytes32" or (param.indexed and param.type == "string"):
            return digest(self.getrandbits(256))
        if param.type == "bytes32[]":
            return [digest(self.getrandbits(256)) for _ in range(self.randrange(4))]
        if param.type.startswith("uint"):
            return self.choice(VALUES)
        return self.choice(
            {"address": ACCOUNTS, "bool": [True, False], "string": texts}[param.type]
        )

    def values(self, params, texts=TEXTS + BROKEN_UTF8) -> list:
        return [self.value(param, texts) for param in params]

    def packed(self, params) -> str:
        return chain.abi_encode([param.type for param in params], self.values(params))

    def spoil(self, text: str, prefix: int = 2) -> str | None:
        if not self.rarely(0.25):
            return self.any_case(text)
        truncate_at = self.randrange(len(text))
        word_start = prefix + 64 * self.randrange(len(text) // 64 + 1)
        pointer = chain.word(
            self.choice([0, 1, 33, 2**31, 2**32 - 1, 2**63, MAX_UINT256])
        )
        overwritten = text[:word_start] + pointer + text[word_start + 64 :]
        suffixed = [
            text + suffix for suffix in ("00", "0", "\n", "0\n", "ff" * 40, "é")
        ]
        malformed = [
            None,
            text[:truncate_at],
            text[:-2],
            text[:-1] + "z",
            "0X" + text[2:],
        ]
        return self.choice([*malformed, *suffixed, *[overwritten] * 4])

    def log(self) -> dict:
        event = self.choice(
            CATALOG.events() + [TOKEN_EVENTS["Transfer"], TOKEN_EVENTS["Approval"]] * 6
        )
        log_fields = chain.log(
            event,
            *self.values(event.params),
            contract=self.any_case(self.choice(CONTRACTS)),
        )
        topics = log_fields["topics"]
        if self.rarely(0.2):
            unknown_topics = [
                None,
                [],
                [None],
                [digest(self.randrange(3))],
                [topics[0].upper(), *topics[1:]],
            ]
            topics = self.choice(
                [
                    *unknown_topics,
                    topics[:-1],
                    topics + [digest(1)],
                    topics[:-1] + [self.spoil(topics[-1])],
                ]
            )
        return log_fields | {"topics": topics, "data": self.spoil(log_fields["data"])}

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def signed_rows(self, event_name: str, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            values = self.values(TOKEN_EVENTS[event_name].params)
            if event_name == "Transfer" and self.rarely(0.4):
                values = [*self.sample(ACCOUNTS[-3:], 2), 5]
            if event_name != "Transfer" and self.rarely():
                values[self.randrange(len(values))] = None
            position = {
                "block": self.choice(BLOCKS),
                "index": self.randrange(3),
                "second": self.choice(SECONDS),
            }
            row = chain.stored(
                event_name,
                *values,
                **position,
                contract=self.choices(CONTRACTS, [8, 3, 1])[0],
            )
            row["transaction_hash"] = digest(self.randrange(2))
            signs = self.choice(
                [[1]] * 6 + [[1, 1], [1, -1], [-1], [1, -1, 1], [-1, -1, 1], [1, 1, 1]]
            )
            rows += [row | {"sign": sign} for sign in signs]
        return rows

    def transaction(self, block: int, index: int) -> dict:
        function = self.choice(CATALOG.functions())
        return {
            "transaction_hash": digest(index),
            "block_number": block,
            "transaction_index": index,
            "from_address": self.choice(ACCOUNTS),
            "to_address": self.choice([*CONTRACTS, None]),
            "sighash": self.choice(
                [function.sig_hash, function.sig_hash, "0x12345678", None]
            ),
            "input": self.spoil(
                function.sig_hash + self.packed(function.params), prefix=10
            ),
        }

    def feed(self) -> list[dict]:
        rows = []
        delivery_id = 0
        heights = {"mainnet": 24_999_990, "side/net": 24_999_990, "Mainnet": 3}
        for _ in range(300):
            network = self.choices(list(heights), [5, 3, 1])[0]
            step = self.choice(
                [1] * 14 + [2, 3, 0, 0, -1, -2, -9, 5000, 5000, 70_000, -4500]
            )
            heights[network] = max(0, heights[network] + step)
            delivery_id += self.choice([1, 1, 2, 3000])
            logs = (
                None
                if self.rarely()
                else [self.log() for _ in range(self.randrange(5))]
            )
            row = chain.delivery(
                delivery_id, heights[network], logs, network, fork=self.randrange(2)
            )
            rows.append(
                row
                | {"logs": logs and row["logs"][::-1]}
                | ({"transactions": None} if self.rarely() else {})
            )
        return self.sample(rows, len(rows))

    def call(self, call_id: int) -> dict:
        function = self.choice(CATALOG.functions())
        args = [chain.text_form(value) for value in self.values(function.params, TEXTS)]
        args = [self.any_case(arg) if len(arg) in (42, 66) else arg for arg in args]
        if args and self.rarely(0.3):
            index = self.randrange(len(args))
            variants = [args[index] + suffix for suffix in (" ", ",", "\n", "0")]
            args[index] = self.choice(
                [
                    None,
                    "",
                    "-1",
                    "True",
                    "٣",
                    "0" * 90 + args[index],
                    str(MAX_UINT256 + 1),
                    *variants,
                ]
            )
        return {
            "call_id": call_id,
            "contract": self.any_case(self.choice(CONTRACTS)),
            "block_number": self.choice(BLOCKS),
            "function_name": (
                function.name.upper() if self.rarely(0.03) else function.name
            ),
            "args": self.choice([None, args + ["1"]]) if self.rarely() else args,
            "output": self.spoil("0x" + self.packed(function.results)),
        }

    def probe(self, probe_id: int) -> tuple:
        account = (
            None
            if self.rarely(0.05)
            else self.any_case(self.choice([*ACCOUNTS, address(1)]))
        )
        block = (
            None
            if self.rarely(0.05)
            else self.choice(BLOCKS) + self.choice([-1, 0, 0, 1])
        )
        return (
            probe_id,
            self.any_case(self.choice([*CONTRACTS, address(1)])),
            account,
            block,
        )

    def payload(self) -> str | None:
        fields = [
            (key, self.any_case(self.choice(ACCOUNTS)))
            for key in ("from", "To", "contract")
        ] + [
            (
                "value",
                self.choice(
                    [
                        *VALUES,
                        *map(str, VALUES),
                        "007",
                        MAX_UINT256 + 1,
                        "",
                        "1e3",
                        1.0,
                        -5,
                    ]
                ),
            ),
            (
                self.choice(["blockNumber", "block_number"]),
                self.choice([*BLOCKS, "12", 2**32]),
            ),
            ("transactionHash", self.any_case(digest(0xABC))),
            ("LogIndex", self.choice([0, 1, 2, "03", 65535, 65536])),
            ("timestamp", self.choice(RAW_TIMESTAMPS + RAW_TIMESTAMPS[:2] * 10)),
        ]
        extra_fields = [
            ("_timestamp", self.choice(RAW_TIMESTAMPS)),
            ("value", 9),
            ("Value", None),
            ("to", ZERO[:-1]),
        ]
        extra_fields += [
            ("_From", 1),
            ("ÜberNote", {"timestamp": 1}),
            ("fee.paidBy", []),
            ("tokenID", ""),
            ("", 0),
        ]
        fields = self.sample(fields, len(fields) - self.rarely(0.05)) + self.sample(
            extra_fields, self.randrange(3)
        )
        text = (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {json.dumps(value)}" for key, value in fields
            )
            + "}"
        )
        malformed = [
            None,
            "",
            "{}",
            "7",
            "null",
            text[:-9],
            f"[{text}]",
            text + "x",
            text + "]",
            text.replace('"', "'"),
        ]
        return (
            self.choice([*malformed, f"{text},{text}", f" {text}\n"])
            if self.rarely(0.15)
            else text
        )


def write_edge_case_dataset(dataset_dir, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    block_timestamps = {block: generator.choice(SECONDS) for block in BLOCKS[4:]}
    raw_logs = [
        chain.raw_log(generator.log(), block, index, timestamp, transaction=index // 8)
        for block, timestamp in block_timestamps.items()
        for index in range(160)
    ]
    transactions = [
        generator.transaction(block, index)
        for block in block_timestamps
        for index in range(2, 40)
    ]
    other_counts = {
        "Approval": 150,
        "Claim": 40,
        "DelegateChanged": 90,
        "DelegateVotesChanged": 200,
    }
    other_counts |= {"MerkleRootChanged": 4, "OwnershipTransferred": 12}
    account_types = [
        "holder",
        "holder",
        "trader",
        "bot",
        "exchange",
        "pool",
        "thief",
        None,
    ]
    labels = [
        (
            generator.any_case(a),
            generator.choice(account_types),
            chain.utc_datetime(generator.randrange(2)),
        )
        for a in ACCOUNTS[:-3] * 2
    ]
    cursors = [
        ("token_events", 1, BLOCKS[-2], digest(1), SECONDS[-1]),
        (
            "token_events",
            2,
            generator.choice(BLOCKS[4:8]),
            digest(2),
            generator.choice(SECONDS[8:20]),
        ),
        ("untimed", 0, 0, None, None),
        ("unstarted", 0, 0, None, 0),
    ]
    watched_addresses = [
        None,
        "",
        CONTRACTS[2][2:],
        *map(generator.any_case, CONTRACTS[:2] * 2),
    ]
    launch_logs = [
        chain.raw_log(random_log(_EdgeCaseGenerator(seed), event)[0], block)
        for block, event in enumerate(LAUNCH_EVENTS)
    ]
    claim_logs, claim_transactions = random_airdrops(seed)
    return chain.write_dataset(
        dataset_dir,
        block_feed=generator.feed(),
        raw_logs=generator.with_repeats(raw_logs),
        raw_transactions=generator.with_repeats(transactions),
        evt_transfer=generator.with_repeats(generator.signed_rows("Transfer", 450)),
        evt_other=[
            row
            for name, count in other_counts.items()
            for row in generator.signed_rows(name, count)
        ],
        contract_calls=[generator.call(call_id) for call_id in range(600)],
        state_probes=[generator.probe(probe_id) for probe_id in range(500)],
        json_transfers=[(line_id, generator.payload()) for line_id in range(600)],
        account_labels=[*labels, (ACCOUNTS[-3], "thief", chain.utc_datetime(0))],
        watched_contracts=[(contract, None) for contract in watched_addresses],
        sync_status=cursors * 2,
        airdrop_logs=launch_logs + claim_logs,
        airdrop_transactions=claim_transactions,
    )
