"""Vectorized Keccak-256 for batches of equal-length messages.

Neither Spark nor `hashlib` provides it: SHA3-256 uses the same permutation but different padding.
"""

from __future__ import annotations

import numpy as np

DIGEST_BYTES = 32
_RATE_BYTES = 136
_ROUNDS = 24


def _compute_round_constants() -> list[np.uint64]:
    """Generate the round constants with the standard's linear-feedback shift register (LFSR)."""
    constants, lfsr = [], 1
    for _ in range(_ROUNDS):
        constant = 0
        for bit in range(7):
            constant |= (lfsr & 1) << (2**bit - 1)
            lfsr = (lfsr << 1) ^ (0x171 if lfsr & 0x80 else 0)
        constants.append(np.uint64(constant))
    return constants


def _compute_rho_pi_tables() -> tuple[np.ndarray, np.ndarray]:
    """Compute the source lane (pi step) and rotation offset (rho step) for each of the 25 lanes."""
    sources = np.zeros(25, np.intp)
    shifts = np.zeros((25, 1), np.uint64)
    x, y = 1, 0
    for step in range(1, 25):
        source = x + 5 * y
        x, y = y, (2 * x + 3 * y) % 5
        sources[x + 5 * y], shifts[x + 5 * y] = source, step * (step + 1) // 2 % 64
    return sources, shifts


_ROUND_CONSTANTS = _compute_round_constants()
_SOURCES, _SHIFTS = _compute_rho_pi_tables()


def _rotate(lanes: np.ndarray, bits: np.ndarray | np.uint64) -> np.ndarray:
    return (lanes << bits) | (lanes >> ((np.uint64(64) - bits) % np.uint64(64)))


def _permute(lanes: np.ndarray) -> np.ndarray:
    """Apply Keccak-f[1600] to a matrix with 25 rows of lanes and one column per message."""
    state = lanes.reshape(5, 5, -1)
    for constant in _ROUND_CONSTANTS:
        parity = np.bitwise_xor.reduce(state, axis=0)
        state = state ^ (
            np.roll(parity, 1, axis=0)
            ^ _rotate(np.roll(parity, -1, axis=0), np.uint64(1))
        )
        state = _rotate(state.reshape(25, -1)[_SOURCES], _SHIFTS).reshape(5, 5, -1)
        state ^= ~np.roll(state, -1, axis=1) & np.roll(state, -2, axis=1)
        state[0, 0] ^= constant
    return state.reshape(25, -1)


def keccak256_rows(messages: np.ndarray) -> np.ndarray:
    """Hash each row of a byte matrix, returning a matrix with one 32-byte digest per row."""
    num_messages, message_length = messages.shape
    padded = np.zeros(
        (num_messages, (message_length // _RATE_BYTES + 1) * _RATE_BYTES), np.uint8
    )
    padded[:, :message_length] = messages
    padded[:, message_length] = 0x01
    padded[:, -1] |= 0x80
    lanes = np.zeros((25, num_messages), np.uint64)
    for block in np.split(padded.view("<u8").T, padded.shape[1] // _RATE_BYTES):
        lanes[: len(block)] ^= block
        lanes = _permute(lanes)
    return np.ascontiguousarray(lanes[: DIGEST_BYTES // 8].T, "<u8").view(np.uint8)


def keccak256(message: bytes) -> bytes:
    """Return the Keccak-256 digest of a single message."""
    return keccak256_rows(np.frombuffer(message, np.uint8)[np.newaxis]).tobytes()
