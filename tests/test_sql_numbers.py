"""Tests for ABI words, token units, powers and roots in SQL, compared with Python integers."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from chaintally.functions.keccak import keccak256
from chaintally.plans.storage import sql_pool_prices
from chaintally.sources.views import SqlConsole, run_exact_sql
from tests import plain
from tests.chain import MAX_UINT256, make_df, utc_datetime, word
from tests.test_sql_amounts import BOUNDARY_VALUES, integers, offer


def test_sqrt_pow_and_abs_match_python_integers(spark):
    rng = random.Random(0)
    roots = [
        *BOUNDARY_VALUES,
        *(rng.getrandbits(rng.randint(1, 400)) for _ in range(150)),
    ]
    numbers = {
        *range(-3, 40),
        *BOUNDARY_VALUES,
        -MAX_UINT256,
        *(root * root + offset for root in roots for offset in (-1, 0, 1)),
    }
    rows = [(x, rng.choice([-1, 0, 1, 2, 5])) for x in numbers] + [
        (2, 256),
        (-3, 101),
        (0, 0),
    ]
    offer(spark, "x string, n int", [*rows, (None, 0), (4, None)])
    actual = integers(
        spark,
        "SELECT x, n, amount_abs(x), amount_sqrt(x), amount_pow(x, n) FROM numbers",
    )
    expected = {
        (x, n, abs(x), math.isqrt(x) if x >= 0 else None, x**n if n >= 0 else None)
        for x, n in rows
    }
    assert set(actual) == expected | {
        (None, 0, None, None, None),
        (4, None, 4, 2, None),
    }


def test_signed_and_unsigned_hex_round_trip(spark):
    rng = random.Random(1)
    numbers = {0, 1, -1, 2**64, 2**255 - 1, 2**255, -(2**255), MAX_UINT256}
    numbers |= {
        rng.choice([1, -1]) * rng.getrandbits(rng.randint(1, 255)) for _ in range(200)
    }
    offer(spark, "x string", [(x,) for x in [*numbers, None]])
    query = """SELECT x, hex, amount_from_hex(hex), amount_from_signed_hex(hex), amount_to_double(x)
        FROM (SELECT x, amount_to_hex(x) AS hex FROM numbers)"""
    expected = {
        (
            str(x),
            "0x" + word(x & MAX_UINT256),
            str(x & MAX_UINT256),
            str((x + 2**255 & MAX_UINT256) - 2**255),
            float(x),
        )
        for x in numbers
    }
    assert set(map(tuple, run_exact_sql(spark, query).collect())) == expected | {
        (None,) * 5
    }


def test_invalid_hex_returns_null_in_plain_spark_sql(spark, warehouse):
    SqlConsole(warehouse)
    two_words = "0x" + word(7) + word(0xAB).upper()
    cases = [
        (two_words, 1, "171"),
        (two_words + "00", 0, "7"),
        (two_words, 2, None),
        (two_words, -1, None),
        (two_words, 2**31 - 1, None),
    ]
    cases += [
        (two_words[:-1], 0, None),
        (two_words + "zz", 0, None),
        (two_words[2:], 0, None),
        (None, 0, None),
        (two_words, None, None),
    ]
    make_df(
        spark, "data string, n int, expected string", cases
    ).createOrReplaceTempView("cases")
    assert spark.sql(
        "SELECT * FROM cases WHERE NOT amount_from_hex(word_at(data, n)).text <=> expected"
    ).isEmpty()
    hex_strings = ["0xFf", "0x", "ff", "0x1z", "0x1" + word(0)]
    query = "SELECT " + ", ".join(f"amount_from_hex('{text}')" for text in hex_strings)
    assert integers(spark, query) == [(255, None, None, None, None)]


def test_parses_token_units_without_precision_loss(spark):
    cases = {
        "'1.5', 18": 15 * 10**17,
        "'-0.0100', 2": -1,
        "'120', 0": 120,
        "'-0.0', 3": 0,
        "NULL, 2": None,
    }
    query = "SELECT " + ", ".join(f"amount_parse({arguments})" for arguments in cases)
    assert integers(spark, query) == [tuple(cases.values())]


@pytest.mark.parametrize(
    "call, message",
    [
        ("amount_parse('0.001', 2)", "at most 2 decimals"),
        ("amount_parse('1e3', 2)", "not a number"),
        (f"amount_to_hex(amount('{MAX_UINT256 + 1}'))", "wider than a word"),
        (f"amount_to_hex(amount('{-(2**255) - 1}'))", "wider than a word"),
    ],
)
def test_lossy_conversion_raises(spark, call, message):
    with pytest.raises(PySparkException, match=f"USER_RAISED_EXCEPTION.*{message}"):
        integers(spark, f"SELECT {call}")


def test_pool_prices_match_python_reference(spark, data_root):
    folder = str(data_root / "sf0.01")
    daily_trades = defaultdict(dict)
    topic = "0x" + keccak256(b"RangeTraded(address,int256,int256,uint160,int24)").hex()
    for row in plain.table(folder, "airdrop_logs"):
        data, topics = plain.hex_bytes(row["data"]) or b"", row["topics"] or []
        if len(topics) == 3 and topics[0] == topic and len(data) >= 96:
            trade = [
                int.from_bytes(data[offset : offset + 32], signed=offset < 64)
                for offset in (0, 32, 64)
            ]
            pool_day = (
                row["address"].lower(),
                utc_datetime(row["block_timestamp"]).date(),
            )
            daily_trades[pool_day][row["block_number"], row["log_index"]] = trade
    expected = []
    for pool_day, trades in daily_trades.items():
        *flows, _ = zip(*trades.values())
        volumes = [sum(map(abs, flow)) for flow in flows]
        whole, fraction = divmod(trades[max(trades)][2] ** 2 * 10**18 >> 192, 10**18)
        metrics = [*map(sum, flows), *volumes, math.isqrt(math.prod(volumes))]
        expected.append(
            (
                *pool_day,
                len(trades),
                *map(str, metrics),
                f"{whole}.{fraction:018d}".rstrip("0").rstrip("."),
            )
        )
    assert (
        sorted(map(tuple, sql_pool_prices(spark, folder).collect()))
        == sorted(expected)
        != []
    )
