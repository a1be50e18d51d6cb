"""Index a block stream and keep dependent views up to date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chaintally.jobs.event_store import EventStore
from chaintally.jobs.indexer import Indexer
from chaintally.session import new_scratch_path
from chaintally.sources.delivery_archive import DeliveryArchive
from chaintally.sources.delivery_files import DeliveryFilter
from chaintally.streaming.aggregates import EventView
from chaintally.streaming.job import start_query, with_rewind_guard
from chaintally.streaming.join_views import DelegatedBalancesView
from chaintally.streaming.live_views import LiveEventView

View = LiveEventView | EventView | DelegatedBalancesView


def update_views(store: EventStore, views: Sequence[View]) -> None:
    """Apply events stored or retracted since each view's last update. Views must share the store's warehouse."""
    for view in views:
        view.catch_up(*(store.tables[store.event(name)] for name in view.event_names))


def index_batch(
    indexer: Indexer, blocks: DataFrame, views: Sequence[View] = ()
) -> None:
    """Apply deliveries, then update `views`."""
    indexer.apply(blocks)
    update_views(indexer.store, views)


def index_block_stream(
    indexer: Indexer,
    blocks: DataFrame,
    views: Sequence[View] = (),
    poll: str | None = None,
) -> StreamingQuery:
    """Index a stream of deliveries with exactly-once semantics across restarts.

    Views catch up first, so a newly attached view is backfilled even if no further block arrives. After a
    rewind, the stream is reread from the beginning and deliveries up to the cursor are skipped.
    """
    indexer.check_scope()
    update_views(indexer.store, views)
    warehouse = indexer.store.warehouse
    return start_query(
        blocks,
        warehouse,
        indexer.stream_id,
        lambda batch, _: index_batch(indexer, batch, views),
        poll,
    )


def build_delivery_filter(indexer: Indexer) -> DeliveryFilter:
    """Build the filter to push down to the indexer's source. Large contract lists are joined later instead."""
    topics = sorted({event.sig_hash for event in indexer.store.events})
    contracts = indexer.contracts
    base_filter = DeliveryFilter(
        indexer.network, indexer.from_block, topics=topics, transactions=False
    )
    if contracts is None or contracts.few is None:
        return base_filter
    return replace(
        base_filter, contracts=sorted(contracts.few), all_but=contracts.inverted
    )


def index_archive_stream(
    indexer: Indexer,
    archive: DeliveryArchive,
    views: Sequence[View] = (),
    poll: str | None = None,
    chunks_per_batch: int | None = None,
) -> StreamingQuery:
    """Like `index_block_stream`, but read only the deliveries after the saved cursor's current position.

    Restarts depend only on the cursor. Other networks, earlier blocks, irrelevant logs and all transactions are
    filtered out at the source. Without `poll`, this returns once the indexer has caught up.
    """
    indexer.check_scope()
    update_views(indexer.store, views)
    handler = with_rewind_guard(
        indexer.store.warehouse,
        indexer.stream_id,
        lambda batch, _: index_batch(indexer, batch, views),
    )
    blocks = archive.stream(
        indexer.position, chunks_per_batch, build_delivery_filter(indexer)
    )
    writer = blocks.writeStream.foreachBatch(handler).trigger(
        processingTime=poll or "0 seconds"
    )
    query = writer.start(checkpointLocation=new_scratch_path(archive.spark, "offsets"))
    if not poll:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query
