"""Test log decoding against hand-encoded bytes. Malformed logs are synthetic."""

from chaintally.operators import logs
from chaintally.operators.contracts import ContractSet, filter_by_contracts
from tests.chain import (
    CATALOG,
    MAX_UINT256,
    TOKEN,
    TRANSFER,
    A,
    B,
    address,
    digest,
    make_df,
    log,
    raw_log,
    word,
)

NOTED = CATALOG.entry("diary", "Noted")


def make_logs_df(spark, contents):
    return logs.normalize_raw_logs(
        make_df(
            spark,
            "raw_logs",
            [raw_log(c, 1, index) for index, c in enumerate(contents)],
        )
    )


def test_decodes_hand_encoded_transfer(spark):
    content = {
        "address": "0x" + "D" * 40,
        "topics": [
            "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
            "0x000000000000000000000000AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA",
            "0xff0000000000000000000000bbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbbb",
        ],
        "data": "0x0000000000000000000000000000000000000000000000056bc75e2d63100000ffff",
    }
    decoded_df = logs.decode_event(make_logs_df(spark, [content]), TRANSFER)
    assert decoded_df.select("contract", *TRANSFER.columns).collect() == [
        (TOKEN, A, B, "100000000000000000000")
    ]


def test_dynamic_values_decode_to_typed_columns_and_convert_to_stacked_format(spark):
    links = [digest(1), digest(2)]
    logs_df = make_logs_df(
        spark,
        [
            log(NOTED, digest(9), "größe", MAX_UINT256, 7, links),
            log(NOTED, digest(9), b"\xffa", 0, 0, []),
        ],
    )
    typed_df = logs.decode_event(logs_df, NOTED)
    assert typed_df.select(*NOTED.columns).collect() == [
        (digest(9), "größe", str(MAX_UINT256), True, links),
        (digest(9), "�a", "0", False, []),
    ]
    assert (
        logs.to_stacked_format(typed_df, NOTED).select("params").collect()
        == logs.decode(logs_df, [NOTED]).select("params").collect()
    )


def test_rejection_reason_is_first_failed_check(spark):
    valid_log = log(TRANSFER, A, B, 1)
    noted_log = log(NOTED, digest(9), "abc", 1, 1, [])
    cases = [
        (valid_log, None),
        (valid_log | {"topics": valid_log["topics"][:2], "data": None}, "topic_count"),
        (log(CATALOG.entry("collectible", "Transfer"), A, B, 1), "topic_count"),
        (valid_log | {"topics": [*valid_log["topics"][:2], None]}, "bad_hex"),
        (valid_log | {"data": None}, "bad_hex"),
        (valid_log | {"data": "0x0"}, "bad_hex"),
        (valid_log | {"data": valid_log["data"][:-2]}, "short_data"),
        (
            noted_log | {"data": "0x" + word(MAX_UINT256) + noted_log["data"][66:]},
            "short_data",
        ),
        (noted_log | {"data": noted_log["data"][:-64] + word(2**27)}, "short_data"),
    ]
    unknown_logs = [
        valid_log | {"topics": topics} for topics in (None, [], [None], [digest(1)])
    ]
    logs_df = make_logs_df(spark, [content for content, _ in cases] + unknown_logs)
    results = logs.try_decode(logs_df, CATALOG.events()).collect()
    assert [row.reason for row in results] == [reason for _, reason in cases]
    assert [row.params for row in results if row.params] == [[A, B, "1"]]


def test_contract_filter_keeps_all_rows_when_unset_and_none_when_empty(spark):
    logs_df = make_logs_df(
        spark, [log(TRANSFER, A, B, 1, contract=contract) for contract in (A, B)]
    )
    single = ContractSet.of(spark, [A])
    empty = ContractSet.of(spark, [])
    assert [
        filter_by_contracts(logs_df, contracts).count()
        for contracts in (None, single, empty, empty.others())
    ] == [2, 1, 0, 2]


def test_invalid_watch_list_entries_are_logged_and_ignored(spark, caplog):
    contracts = ContractSet.of(
        spark, [A, "0x" + "A" * 40, A[2:], A[:-1], A + "\n", "", None]
    )
    assert set(contracts.listed.collect()) == {(A,)}
    assert A[:-1] + "'" in caplog.text


def test_contract_filter_supports_large_watch_list(spark):
    contracts = ContractSet.from_table(
        spark.range(200_000).selectExpr("format_string('0x%040X', id) AS address")
    )
    logs_df = make_logs_df(
        spark,
        [
            log(TRANSFER, A, B, 1, contract=address(number))
            for number in (199_999, 200_000)
        ],
    )
    assert filter_by_contracts(logs_df, contracts).select("contract").collect() == [
        (address(199_999),)
    ]


def test_empty_catalog_decodes_no_logs(spark):
    assert logs.try_decode(make_logs_df(spark, [log(TRANSFER, A, B, 1)]), []).isEmpty()
