"""Pure-Python helpers that generate, encode and format random test values of any ABI type."""

import json

from chaintally.plans.indexing import LAUNCH_ABI
from chaintally.sources.settings import events_from_file
from tests.chain import TOKEN, word

LAUNCH_EVENTS = events_from_file(LAUNCH_ABI)


def members(abi_type, value):
    """Return the name, type and value of each array element or tuple field."""
    if abi_type.element:
        return [
            (str(index), abi_type.element, item) for index, item in enumerate(value)
        ]
    return [(name, field_type, value[name]) for name, field_type in abi_type.fields]


def random_value(rng, abi_type):
    kind = abi_type.kind
    if abi_type.element:
        return [
            random_value(rng, abi_type.element)
            for _ in range(abi_type.length or rng.randrange(4))
        ]
    if abi_type.fields:
        return {
            name: random_value(rng, field_type) for name, field_type in abi_type.fields
        }
    if "int" in kind:
        bits = int(kind.partition("int")[2])
        min_value = 0 if kind[0] == "u" else -(2 ** (bits - 1))
        magnitude = rng.getrandbits(rng.randrange(bits))
        return str(
            rng.choice(
                [
                    min_value,
                    min_value + 2**bits - 1,
                    0,
                    magnitude,
                    max(min_value, -magnitude),
                    max(min_value, -16),
                ]
            )
        )
    if kind == "bool":
        return rng.random() < 0.5
    if kind == "string":
        return "".join(rng.choices('a,"\\\né🪙', k=rng.choice([0, 3, 32])))
    size = (
        20
        if kind == "address"
        else int(kind.removeprefix("bytes") or rng.choice([0, 1, 32, 45]))
    )
    return "0x" + rng.randbytes(size).hex()


def encode_all(typed_values) -> str:
    encoded_values = [
        (abi_type.is_dynamic, encode(abi_type, value))
        for abi_type, value in typed_values
    ]
    head, tail = "", ""
    head_bytes = sum(
        32 if is_dynamic else len(encoded) // 2
        for is_dynamic, encoded in encoded_values
    )
    for is_dynamic, encoded in encoded_values:
        head += word(head_bytes + len(tail) // 2) if is_dynamic else encoded
        tail += encoded if is_dynamic else ""
    return head + tail


def encode(abi_type, value) -> str:
    if abi_type.element or abi_type.fields:
        length_prefix = (
            word(len(value)) if abi_type.element and not abi_type.length else ""
        )
        return length_prefix + encode_all(
            typed_value for _, *typed_value in members(abi_type, value)
        )
    if abi_type.kind in ("string", "bytes"):
        payload_hex = value.encode().hex() if abi_type.kind == "string" else value[2:]
        return (
            word(len(payload_hex) // 2) + payload_hex + "0" * (-len(payload_hex) % 64)
        )
    if abi_type.kind.startswith("bytes"):
        return value[2:].ljust(64, "0")
    return word(value if abi_type.kind == "address" else int(value) % 2**256)


def text_form(abi_type, value) -> str:
    if abi_type.element and abi_type.element.is_word:
        return ",".join(text_form(abi_type.element, item) for item in value)
    return (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def random_log(rng, event):
    """Return a random log for `event` and its expected decoded values."""
    values = [random_value(rng, param.stored_type) for param in event.params]
    param_values = list(zip(event.params, values, strict=True))
    topics = [event.sig_hash] + [
        "0x" + encode(param.stored_type, value)
        for param, value in param_values
        if param.indexed
    ]
    data = encode_all(
        (param.abi_type, value) for param, value in param_values if not param.indexed
    )
    return {
        "address": TOKEN,
        "topics": topics,
        "data": "0x" + rng.choice([data, data.upper()]),
    }, values
