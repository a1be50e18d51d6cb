"""Test physical plan properties that results on small datasets would not reveal."""

import pytest

from chaintally.abi import TOKEN_EVENTS
from chaintally.operators import logs
from chaintally.operators.contracts import ContractSet, filter_by_contracts
from chaintally.plans import decoding, holdings, state
from chaintally.sources.dataset import Dataset
from tests.chain import address
from tests.compare import collect_sorted_rows


@pytest.fixture
def explained(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "plan",
    [
        decoding.flatten_block_logs,
        lambda spark, folder: logs.decode_nested(
            Dataset(spark, folder).table("block_feed"), [*TOKEN_EVENTS.values()]
        ),
        decoding.encode_calls,
        decoding.decode_call_results,
        decoding.parse_timestamps,
        lambda spark, folder: logs.try_decode(
            Dataset(spark, folder).logs(), Dataset(spark, folder).catalog.events()
        ),
    ],
)
def test_decoding_uses_no_shuffle_or_python_udfs(spark, awkward, explained, plan):
    plan_text = explained(plan(spark, awkward))
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_block_records_scan_feed_once_and_shuffle_only_for_large_watch_list(
    spark, awkward, explained
):
    plan_text = explained(decoding.events_by_block(spark, awkward))
    assert (
        plan_text.count("block_feed.parquet") == 1
        and "Exchange" not in plan_text
        and "Python" not in plan_text
    )

    data = Dataset(spark, awkward)
    feed_df = data.table("block_feed").select("delivery_id", "logs")
    padded_set = ContractSet.of(
        spark, [*data.watched.few, *data.watched.few, *map(address, range(1000, 1300))]
    )
    assert padded_set.few is None
    for small_set, large_set in (
        (data.watched, padded_set),
        (data.watched.others(), padded_set.others()),
    ):
        joined_df = logs.decode_nested(feed_df, data.token_events, large_set)
        assert explained(joined_df).count("block_feed.parquet") == 1
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            logs.decode_nested(feed_df, data.token_events, small_set)
        )
        assert collect_sorted_rows(
            filter_by_contracts(data.logs(), large_set)
        ) == collect_sorted_rows(filter_by_contracts(data.logs(), small_set))


def test_log_transaction_join_scans_each_table_once(spark, awkward, explained):
    plan_text = explained(decoding.join_log_transactions(spark, awkward))
    assert (
        plan_text.count("raw_logs.parquet"),
        plan_text.count("raw_transactions.parquet"),
    ) == (1, 1) and "_shard" not in plan_text


def test_bucketed_exports_join_without_any_exchange(spark, awkward, explained):
    plan_text = explained(decoding.join_bucketed_transactions(spark, awkward))
    assert (
        plan_text.count("Bucketed: true") == 2
        and "SortMergeJoin" in plan_text
        and "Exchange" not in plan_text
    )


def test_block_scan_pushes_down_filters_and_prunes_nested_log_fields(
    spark, awkward, explained
):
    plan_text = explained(decoding.scan_blocks_from_height(spark, awkward))
    assert (
        "EqualTo(network,mainnet)" in plan_text
        and "GreaterThanOrEqual(header.number,25000000)" in plan_text
    )
    assert "logs:array<struct<logIndex:int>>" in plan_text


def test_shared_table_scan_pushes_down_event_filter_and_prunes_columns(
    spark, awkward, explained
):
    plan_text = explained(state.current_votes(spark, awkward))
    assert (
        "EqualTo(event_name,DelegateVotesChanged)" in plan_text
        and "spender" not in plan_text
    )


def test_top_holders_applies_partial_limit_before_shuffle(spark, awkward, explained):
    assert "20, Partial" in explained(holdings.top_holders(spark, awkward))
