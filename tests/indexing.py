"""Indexer test helpers. Each block contains one transfer and one claim with the same value."""

from chaintally.abi import TOKEN_EVENTS
from chaintally.jobs.event_store import EventStore
from chaintally.jobs.indexer import Indexer
from chaintally.operators import changelog
from tests.chain import TRANSFER, A, B, delivery, log

CLAIM = TOKEN_EVENTS["Claim"]


def make_payment_delivery(delivery_id, height, value, **kwargs):
    return delivery(
        delivery_id,
        height,
        [log(TRANSFER, A, B, value), log(CLAIM, A, value)],
        **kwargs
    )


def make_indexer(warehouse, **kwargs):
    return Indexer(EventStore(warehouse, [CLAIM, TRANSFER], "evt"), "mainnet", **kwargs)


def live_values(indexer):
    """Return the sorted values of the live transfers, asserting that they match the claim values."""
    events = changelog.nets(indexer.store.signed_stack()).filter("net != 0").collect()
    assert {event.net for event in events} <= {1}
    transfers, claims = (
        [int(e.params[-1]) for e in events if e.event_name == name]
        for name in ("Transfer", "Claim")
    )
    assert sorted(transfers) == sorted(claims)
    return sorted(transfers)
