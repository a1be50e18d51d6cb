"""ABI event and function definitions, used to derive decoders and table schemas."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from chaintally.functions.abi_types import INT_BITS, UINT_BITS, AbiType
from chaintally.functions.keccak import keccak256
from chaintally.functions.names import snake_case
from chaintally.schemas import ENVELOPE, ENVELOPE_TYPES

SELECTOR_LENGTH = len("0x") + 8

# `timestamp` is reserved because JSON exports use it as the name of `block_time`.
_RESERVED_COLUMNS = frozenset({*ENVELOPE, "timestamp", "sign", "month", "commit_seq"})
KEYWORD_COLUMNS = {"from": "from_address", "to": "to_address"}


@dataclass(frozen=True)
class Param:
    """An event or function parameter, a function return value, or a tuple component."""

    name: str
    type: str
    indexed: bool = False
    components: tuple[Param, ...] = ()

    @property
    def abi_type(self) -> AbiType:
        """The declared ABI type."""
        fields = _params_by_column_name(self.components, reserved=(), renamed={})
        return AbiType.named(
            self.type, [(name, field.abi_type) for name, field in fields.items()]
        )

    @property
    def stored_type(self) -> AbiType:
        """The type stored in the log. Indexed parameters are stored as a hash unless they are single-word scalars."""
        return (
            AbiType("bytes32")
            if self.indexed and not self.abi_type.is_word
            else self.abi_type
        )

    @property
    def signature_type(self) -> str:
        """The canonical type name used in signatures, with tuples expanded."""
        return self.type.replace(
            "tuple", f"({','.join(field.signature_type for field in self.components)})"
        )


def _params_by_column_name(
    params: Sequence[Param], reserved: Collection[str], renamed: Mapping[str, str]
) -> dict[str, Param]:
    """Map snake_case column names to parameters. Reserved, duplicate or missing names get an `arg_` prefix."""
    columns = {}
    for position, param in enumerate(params):
        name = snake_case(param.name) or f"arg_{position}"
        name = renamed.get(name, name)
        while name in reserved or name in columns:
            name = f"arg_{name}"
        columns[name] = param
    return columns


def get_param_types(params: Iterable[Param]) -> list[AbiType]:
    """Return the declared ABI type of each parameter."""
    return [param.abi_type for param in params]


@dataclass(frozen=True)
class Entry:
    """An event, or a function of kind `view` or `write`. `sig_hash` is the event's topic0 or the function selector."""

    entry_id: int
    abi_name: str
    kind: str
    name: str
    sig_hash: str
    params: tuple[Param, ...]
    results: tuple[Param, ...] = ()

    def __post_init__(self) -> None:
        try:
            get_param_types((*self.params, *self.results))
        except ValueError as error:
            raise ValueError(f"{self.abi_name}.{self.name} uses {error}") from None

    @classmethod
    def declare(
        cls,
        entry_id: int,
        abi_name: str,
        kind: str,
        name: str,
        params: Sequence[Param],
        results: Sequence[Param] = (),
    ) -> Entry:
        """Create an entry, computing its topic0 or selector from its signature."""
        digest = (
            "0x"
            + keccak256(
                f"{name}({','.join(param.signature_type for param in params)})".encode()
            ).hex()
        )
        sig_hash = digest if kind == "event" else digest[:SELECTOR_LENGTH]
        return cls(
            entry_id, abi_name, kind, name, sig_hash, tuple(params), tuple(results)
        )

    @property
    def param_types(self) -> list[str]:
        """The canonical type names of the parameters."""
        return [param.signature_type for param in self.params]

    @property
    def result_types(self) -> list[str]:
        """The canonical type names of the return values."""
        return [result.signature_type for result in self.results]

    @property
    def columns(self) -> dict[str, Param]:
        """The parameters, keyed by column name."""
        return _params_by_column_name(self.params, _RESERVED_COLUMNS, KEYWORD_COLUMNS)

    @property
    def integer_columns(self) -> tuple[str, ...]:
        """The names of the scalar integer columns, which are stored as decimal strings."""
        return tuple(
            name
            for name, param in self.columns.items()
            if param.type in UINT_BITS | INT_BITS
        )

    @property
    def column_types(self) -> dict[str, str]:
        """The SQL type of each column of a typed event: envelope columns first, then parameters."""
        return ENVELOPE_TYPES | {
            name: param.stored_type.sql_type() for name, param in self.columns.items()
        }


class AbiCatalog:
    """ABI entries ordered by `entry_id`. If several share a hash or name, the first takes precedence."""

    def __init__(self, entries: Iterable[Entry]):
        self.entries = sorted(entries, key=lambda entry: entry.entry_id)

    def events(self, abi_name: str | None = None) -> list[Entry]:
        """Return all events, optionally filtered by ABI name."""
        return [
            entry
            for entry in self.entries
            if entry.kind == "event" and abi_name in (None, entry.abi_name)
        ]

    def functions(self, abi_name: str | None = None) -> list[Entry]:
        """Return all functions, optionally filtered by ABI name."""
        function_entries = [
            entry for entry in self.entries if entry.kind in ("view", "write")
        ]
        return [
            entry for entry in function_entries if abi_name in (None, entry.abi_name)
        ]

    def entry(self, abi_name: str, name: str) -> Entry:
        """Look up an event or function by name in the given ABI."""
        for entry in self.entries:
            if (entry.abi_name, entry.name) == (abi_name, name):
                return entry
        raise KeyError(f"the catalogue has no {abi_name}.{name}")


def index_by_hash(entries: Sequence[Entry]) -> dict[str, Entry]:
    """Map each topic0 or selector to its first entry."""
    return {entry.sig_hash: entry for entry in reversed(entries)}


def index_by_name(entries: Sequence[Entry]) -> dict[str, Entry]:
    """Map each name to its first entry."""
    return {entry.name: entry for entry in reversed(entries)}


TOKEN_ABI = "token"

# Events of a governance token with an airdrop. Each parameter is (name, type, indexed).
_TOKEN_EVENT_PARAMS = {
    "Approval": [
        ("owner", "address", True),
        ("spender", "address", True),
        ("value", "uint256", False),
    ],
    "Claim": [("claimant", "address", True), ("amount", "uint256", False)],
    "DelegateChanged": [
        ("delegator", "address", True),
        ("fromDelegate", "address", True),
        ("toDelegate", "address", True),
    ],
    "DelegateVotesChanged": [
        ("delegate", "address", True),
        ("previousBalance", "uint256", False),
        ("newBalance", "uint256", False),
    ],
    "MerkleRootChanged": [("merkleRoot", "bytes32", False)],
    "OwnershipTransferred": [
        ("previousOwner", "address", True),
        ("newOwner", "address", True),
    ],
    "Transfer": [
        ("from", "address", True),
        ("to", "address", True),
        ("value", "uint256", False),
    ],
}
TOKEN_EVENTS = {
    name: Entry.declare(
        entry_id, TOKEN_ABI, "event", name, [Param(*param) for param in params]
    )
    for entry_id, (name, params) in enumerate(_TOKEN_EVENT_PARAMS.items())
}
