import json

import pytest
from pyspark.errors import StreamingQueryException

from chaintally.sources.blocks import stream_blocks
from chaintally.sources.warehouse import Warehouse
from chaintally.streaming.records import BlockRecordPublisher
from tests.chain import TRANSFER, A, B, delivery, make_df, log


def test_only_unacknowledged_batches_are_redelivered(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    received_batches = []
    input_dir.mkdir()

    def consumer(records, last_delivery):
        received_batches.append(
            (
                last_delivery,
                sorted(
                    (row.delivery_id, len(row.transfer)) for row in records.collect()
                ),
            )
        )
        if len(received_batches) == 2:
            raise ConnectionError("lost")

    def make_publisher():
        return BlockRecordPublisher(
            Warehouse(spark, str(tmp_path / "state")), [TRANSFER], consumer, "mainnet"
        )

    def run_stream(*new_deliveries):
        if new_deliveries:
            (input_dir / f"{new_deliveries[0]['delivery_id']}.json").write_text(
                "\n".join(map(json.dumps, new_deliveries))
            )
        make_publisher().start(stream_blocks(spark, str(input_dir))).awaitTermination()

    run_stream(delivery(1, 10, [log(TRANSFER, A, B, 1)]), delivery(2, 10, None))
    with pytest.raises(StreamingQueryException, match="lost"):
        run_stream(delivery(5, 11))
    assert make_publisher().warehouse.cursor("block_records").position == 2
    run_stream()
    run_stream()
    # Spark replays a batch if the job stops between the acknowledgement and its own checkpoint.
    make_publisher().apply(make_df(spark, "block_feed", [delivery(5, 11)]))
    assert received_batches == [(2, [(1, 1), (2, 0)]), (5, [(5, 0)]), (5, [(5, 0)])]
    with pytest.raises(StreamingQueryException, match="delivery 3 arrived after 5"):
        run_stream(delivery(3, 11))
