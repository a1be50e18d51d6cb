"""Sequential reference implementation of pivotal rounding, using the same random draws as the Spark job."""

import math
from collections import Counter, defaultdict

import xxhash


def spark_hash(*parts) -> int:
    """Compute Spark's `xxhash64` over strings and integers, with integers given as (value, byte width)."""
    state = 42
    for part in parts:
        data = (
            part.encode()
            if isinstance(part, str)
            else part[0].to_bytes(part[1], "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def uniform_hash(mixture, level, key) -> float:
    return (
        spark_hash((mixture.seed, 4), (level, 4), *((part, 8) for part in key)) % 2**64
        >> 11
    ) / 2**53


def round_long_documents(documents, target_words, mixture, copies) -> float:
    """Round the copy counts of long documents, longest first, and return the sampling rate for the rest."""
    total_words = remaining_words = sum(
        size * repeats for size, _, repeats in documents
    )
    budget, rate_bounds = target_words, [
        (0, mixture.max_copies),
        (math.floor(target_words / total_words), math.ceil(target_words / total_words)),
    ]
    while True:
        rate = (
            min(max(budget / remaining_words, 0), mixture.max_copies)
            if remaining_words
            else 0
        )
        if not documents or documents[-1][0] * mixture.fan_in <= total_words:
            return rate
        size, key, repeats = documents.pop()
        remaining_words, expected_copies = (
            remaining_words - size * repeats,
            repeats * rate,
        )
        candidates = [math.floor(expected_copies), math.ceil(expected_copies)][
            :: -1 if uniform_hash(mixture, -1, key) < expected_copies % 1 else 1
        ]
        residuals = {count: budget - count * size for count in candidates}
        copies[key[0]] = min(
            residuals,
            key=lambda n: [
                max(
                    low * remaining_words - residuals[n],
                    residuals[n] - high * remaining_words,
                    0,
                )
                for low, high in rate_bounds
            ],
        )
        budget = residuals[copies[key[0]]]


def run_pivotal_sampling(candidates, level, mixture, copies) -> list:
    """Apply pairwise pivotal sampling to [capacity, key, mass] candidates and return the one left undecided."""
    pivot, *remaining = sorted(candidates, reverse=True)
    for candidate in remaining:
        gains = [
            min(dst[0] - dst[2], src[2])
            for dst, src in ((pivot, candidate), (candidate, pivot))
        ]
        pivot_receives = (
            uniform_hash(mixture, level, candidate[1]) * sum(gains) < gains[1]
        )
        (capacity, key, _), donor = (
            (pivot, candidate) if pivot_receives else (candidate, pivot)
        )
        mass = pivot[2] + candidate[2]
        copies[key[0]] += mass >= capacity
        pivot = (
            [*donor[:2], mass - capacity] if mass >= capacity else [capacity, key, mass]
        )
    return pivot


def sequential_copies(rows, targets, mixture) -> Counter:
    """Return the copy count per `doc_id` for (doc_id, text, source) rows, which must not contain nulls."""
    copies = Counter()
    docs_by_source = defaultdict(list)
    for (doc_id, text, source), repeats in Counter(rows).items():
        key = doc_id, spark_hash((doc_id, 8), text, source, *[(0, 4)] * 3)
        docs_by_source[source].append((len(text.split()), key, repeats))
    for source, documents in docs_by_source.items():
        num_leaves = math.ceil(
            sum(repeats for *_, repeats in documents) / mixture.fan_in
        )
        nodes = defaultdict(list)
        documents.sort()
        rate = round_long_documents(documents, targets[source], mixture, copies)
        for size, key, repeats in documents:
            copies[key[0]], fraction = divmod(repeats * rate, 1)
            if fraction:
                leaf = (
                    spark_hash((mixture.seed, 4), *((part, 8) for part in key))
                    % num_leaves
                )
                nodes[leaf].append([size, key, fraction * size])
        for level in range(num_leaves.bit_length()):
            child_nodes, nodes = nodes, defaultdict(list)
            for node, candidates in child_nodes.items():
                nodes[node // mixture.fan_in].append(
                    run_pivotal_sampling(candidates, level, mixture, copies)
                )
        for capacity, key, mass in nodes[0]:
            copies[key[0]] += uniform_hash(mixture, -1, key) * capacity < mass
    return copies
