from chaintally.operators import trades
from chaintally.plans.usage import transaction_swaps
from tests.chain import (
    FEBRUARY,
    MAX_UINT256,
    TOKEN,
    TRANSFER,
    A,
    B,
    C,
    digest,
    make_df,
    log,
    raw_log,
    stored,
    write_dataset,
)
from tests.compare import collect_sorted_rows

DAY = 86400


def test_swap_requires_exactly_one_net_outflow_and_one_net_inflow(splitting, tmp_path):
    outgoing, incoming = (A, C), (C, A)
    legs_by_block = {
        1: [(TOKEN, *outgoing, MAX_UINT256)] * 8
        + [
            (B, *incoming, 9),
            (B, *outgoing, 2),
            (C, *outgoing, 5),
            (C, *incoming, 5),
            (C, B, C, 1),
        ],
        2: [(TOKEN, *outgoing, 1), (B, *incoming, 1), (C, *incoming, 1)],
        3: [(TOKEN, *outgoing, 1), (B, A, A, 1)],
        4: [(TOKEN, *outgoing, 1), (B, *incoming, 1)],
    }
    logs = [
        raw_log(log(TRANSFER, *transfer_args, contract=contract), block, index)
        for block, legs in legs_by_block.items()
        for index, (contract, *transfer_args) in enumerate(legs)
    ]
    transactions = [(digest(0), block, 0, A, C, None, None) for block in (1, 2, 3)]
    folder = write_dataset(
        tmp_path, raw_logs=logs * 2, raw_transactions=transactions * 2
    )
    assert collect_sorted_rows(transaction_swaps(splitting, folder)) == [
        (1, digest(0), A, TOKEN, str(8 * MAX_UINT256), B, "7")
    ]


def test_round_trip_requires_return_transfer_later_on_chain_and_within_one_day(spark):
    # One case per transfer value: (block offset, delay in seconds) of the return transfer.
    return_offsets = {1: (1, 0), 2: (1, DAY), 4: (1, DAY + 1), 8: (1, -1), 16: (0, 5)}
    rows = [stored("Transfer", A, B, 1, block=9, second=FEBRUARY)]
    for value, (block_offset, delay_seconds) in return_offsets.items():
        rows.append(stored("Transfer", A, B, value, block=10, second=FEBRUARY + 7))
        rows.append(
            stored(
                "Transfer",
                B,
                A,
                value,
                block=10 + block_offset,
                second=FEBRUARY + 7 + delay_seconds,
            )
        )
    assert collect_sorted_rows(
        trades.detect_round_trips(make_df(spark, "evt_transfer", rows))
    ) == [(TOKEN, A, B, 3, "4")]
