"""Merkle tree functions that use sorted-pair hashing."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from chaintally.functions import keccak
from chaintally.functions.keccak import DIGEST_BYTES, keccak256_rows

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(keccak)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_SCHEMA = "proof array<binary>, turns long, root binary"
_PROOF_RESULT_TYPE = pa.struct({"root": pa.string(), "index": pa.string()})


def _hex_to_byte_matrix(hex_values: Sequence[str]) -> np.ndarray:
    raw_bytes = bytes.fromhex("".join(value.removeprefix("0x") for value in hex_values))
    return np.frombuffer(raw_bytes, np.uint8).reshape(len(hex_values), -1)


def _is_greater(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.view(f"S{DIGEST_BYTES}") > right.view(f"S{DIGEST_BYTES}")).ravel()


def _hash_sorted_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    needs_swap = _is_greater(left, right)[:, None]
    return keccak256_rows(
        np.where(needs_swap, np.hstack([right, left]), np.hstack([left, right]))
    )


def _to_binary_array(nodes: np.ndarray) -> pa.Array:
    return pa.array(nodes.view(f"V{DIGEST_BYTES}").ravel().tolist(), pa.binary())


def _process_proof_batch(leaves: pa.Array, proofs: pa.Array) -> pa.Array:
    """Compute the root and leaf index for a batch of proofs, vectorized per tree level."""
    not_null = leaves.is_valid().to_numpy(zero_copy_only=False)
    if not not_null.any():
        return pa.nulls(len(leaves), _PROOF_RESULT_TYPE)
    leaf_bytes = leaves.filter(not_null).to_pylist()
    proof_bytes = proofs.filter(not_null).to_pylist()
    nodes = keccak256_rows(
        np.frombuffer(b"".join(leaf_bytes), np.uint8).reshape(len(leaf_bytes), -1)
    )
    siblings = np.frombuffer(b"".join(proof_bytes), np.uint8).reshape(-1, DIGEST_BYTES)
    depths = np.array([len(proof) // DIGEST_BYTES for proof in proof_bytes])
    offsets = np.cumsum(depths) - depths
    indexes = np.zeros(len(nodes), object)
    for level in range(depths.max()):
        active = depths > level
        current = nodes[active]
        sibling = siblings[offsets[active] + level]
        nodes[active] = _hash_sorted_pairs(current, sibling)
        indexes[active] = (indexes[active] * 2 + _is_greater(current, sibling)) % 2**256
    results = [
        ("0x" + node.tobytes().hex(), str(index))
        for node, index in zip(nodes, indexes, strict=True)
    ]
    return pa.array(results, _PROOF_RESULT_TYPE).take(
        pa.array(np.cumsum(not_null) - 1, mask=~not_null)
    )


def process_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle `root` and leaf `index` from a proof, both as strings. Return null for a null leaf.

    `leaf` is the unhashed content and must have the same length in every row. `proof` is the concatenated sibling
    hashes. Both are binary. The index has one bit per level, from leaf to root, set when the node on the path is
    greater than its sibling.
    """
    return arrow_udf(_process_proof_batch, "root string, index string")(leaf, proof)


def _hash_leaf_batch(leaves: pa.Array) -> pa.Array:
    return _to_binary_array(keccak256_rows(_hex_to_byte_matrix(leaves.to_pylist())))


def leaf_hash(leaf: Column) -> Column:
    """Return the binary Keccak-256 hash of a hex-encoded leaf, which must have the same length in every row."""
    return arrow_udf(_hash_leaf_batch, "binary")(leaf)


def paths_to_root(level: pa.Table) -> pa.Table:
    """Build a Merkle tree from the nodes sorted by `place`, and replace `node` with the `PATH_SCHEMA` columns.

    `turns` has one bit per proof step, from node to root, set when the node on the path is greater than its sibling.
    """
    level = level.sort_by("place")
    nodes = np.frombuffer(b"".join(level["node"].to_pylist()), np.uint8).reshape(
        -1, DIGEST_BYTES
    )
    ancestors = np.arange(len(nodes))
    path_bits = np.zeros(len(nodes), np.int64)
    height = (len(nodes) - 1).bit_length()
    siblings = np.zeros((len(nodes), height, DIGEST_BYTES), np.uint8)
    paired = np.zeros((len(nodes), height), bool)
    for step in range(height):
        has_sibling = paired[:, step] = (ancestors ^ 1) < len(nodes)
        sibling = siblings[has_sibling, step] = nodes[ancestors[has_sibling] ^ 1]
        path_bits[has_sibling] = 2 * path_bits[has_sibling] + _is_greater(
            nodes[ancestors[has_sibling]], sibling
        )
        end = len(nodes) // 2 * 2
        nodes = np.vstack([_hash_sorted_pairs(nodes[:end:2], nodes[1::2]), nodes[end:]])
        ancestors = ancestors // 2
    proofs = pa.ListArray.from_arrays(
        np.append(0, paired.sum(axis=1).cumsum()), _to_binary_array(siblings[paired])
    )
    path_columns = {
        "proof": proofs,
        "turns": path_bits,
        "root": _to_binary_array(nodes[ancestors]),
    }
    return pa.table(
        {name: level[name] for name in level.column_names if name != "node"}
        | path_columns
    )
