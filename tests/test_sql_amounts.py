"""Tests for exact SQL amounts and the views that expose them, compared with Python integers."""

import itertools
import random
from collections import defaultdict
from pathlib import Path
from statistics import median_low

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from chaintally.functions import sql_amounts
from chaintally.plans.storage import sql_exact_amounts
from chaintally.sources.tables import event_table
from chaintally.sources.views import SqlConsole, run_exact_sql
from chaintally.sources.warehouse import Warehouse, TableWrite
from chaintally.streaming.aggregates import MaterializedView
from tests.chain import FEBRUARY, MAX_UINT256, TRANSFER, A, B, make_df, stored
from tests.compare import connect_duckdb

EVENTS = event_table(TRANSFER, "evt")
MARCH = FEBRUARY + 29 * 86400
BOUNDARY_VALUES = [0, 1, 9, 2**63, MAX_UINT256, MAX_UINT256 * MAX_UINT256] + [
    10**n + offset for n in (8, 16, 19, 32, 38, 72) for offset in (-1, 0, 1)
]


def offer(spark, schema, rows):
    """Register integer rows as the `numbers` temp view, converting string columns to amounts."""
    column_types = [column.split()[1] for column in schema.split(",")]
    serialized_rows = [
        [
            str(n) if dtype == "string" and n is not None else n
            for n, dtype in zip(row, column_types)
        ]
        for row in rows
    ]
    numbers_df = make_df(spark, schema, serialized_rows).repartition(4)
    amount_columns = [name for name, dtype in numbers_df.dtypes if dtype == "string"]
    sql_amounts.to_sql_amounts(numbers_df, amount_columns).createOrReplaceTempView(
        "numbers"
    )


def integers(spark, query):
    return [
        tuple(value and int(value) for value in row)
        for row in run_exact_sql(spark, query).collect()
    ]


def make_transfers_df(spark, *transfers):
    rows = [
        stored("Transfer", A, B, value, block=1, second=second, sign=sign)
        for value, second, sign in transfers
    ]
    return make_df(spark, "evt_transfer", rows)


def test_arithmetic_matches_python_integers(spark):
    rng = random.Random(0)
    pairs = list(itertools.product(BOUNDARY_VALUES, repeat=2))
    for _ in range(400):
        divisor, quotient = rng.getrandbits(rng.randint(1, 300)), rng.getrandbits(
            rng.randint(1, 300)
        )
        pairs += [
            (divisor * quotient + remainder, divisor)
            for remainder in (-1, 0, 1, rng.randint(0, divisor))
        ]
    pairs += [(rng.choice([x, -x]), rng.choice([y, -y])) for x, y in pairs]
    offer(spark, "x string, y string", [*pairs, (None, 1), (MAX_UINT256, None)])
    select_list = ", ".join(
        f"amount_{name}(x, y)" for name in ("add", "sub", "mul", "div", "mod")
    )
    expected = {
        (x, y, x < y, x + y, x - y, x * y, *(divmod(x, y) if y else (None, None)))
        for x, y in pairs
    }
    expected |= {(None, 1, *[None] * 6), (MAX_UINT256, *[None] * 7)}
    assert (
        set(integers(spark, f"SELECT x, y, x < y, {select_list} FROM numbers"))
        == expected
    )


def test_ordering_aggregates_and_window_sums_are_exact(spark):
    values = [
        *BOUNDARY_VALUES,
        *(-boundary for boundary in BOUNDARY_VALUES[1::2]),
        *[MAX_UINT256] * 200,
    ]
    offer(spark, "place int, x string", [*enumerate(values), (-1, None)])
    assert integers(spark, "SELECT x FROM numbers WHERE place >= 0 ORDER BY x") == [
        (x,) for x in sorted(values)
    ]
    grouped_query = """SELECT min(x), max(x), amount_sum(x), AMOUNT_SUM (x) FILTER (WHERE (x < amount(0)))
                 FROM numbers GROUP BY place < 0 ORDER BY 1 NULLS LAST"""
    negative_sum = sum(value for value in values if value < 0)
    assert integers(spark, grouped_query) == [
        (min(values), max(values), sum(values), negative_sum),
        (None,) * 4,
    ]
    running_sum_query = "SELECT amount_sum(x) OVER (ORDER BY place) FROM numbers WHERE place >= 0 ORDER BY place"
    assert integers(spark, running_sum_query) == [
        (total,) for total in itertools.accumulate(values)
    ]
    squares_query = f"SELECT amount_sum(amount_mul(x, x)) FROM numbers WHERE x = amount('{MAX_UINT256}')"
    assert integers(spark, squares_query) == [(201 * MAX_UINT256 * MAX_UINT256,)]


def test_groups_are_filtered_and_ordered_by_their_sums(spark):
    offer(
        spark,
        "owner int, x string",
        [(1, 9), (2, 5), (2, 5), (3, MAX_UINT256), (3, 1), (4, 1)],
    )
    grouping_sql = "FROM numbers GROUP BY owner"
    assert integers(
        spark, f"SELECT owner {grouping_sql} ORDER BY amount_sum(x) DESC"
    ) == [(3,), (2,), (1,), (4,)]
    having_query = f"SELECT owner, amount_sum(x) AS total {grouping_sql} HAVING total > amount(9) ORDER BY total"
    assert integers(spark, having_query) == [(2, 10), (3, MAX_UINT256 + 1)]
    assert run_exact_sql(
        spark, f"SELECT owner, amount_sum(x) {grouping_sql}"
    ).columns == ["owner", "amount_sum_1"]


def test_conversion_and_formatting(spark):
    query = """SELECT amount('-000'), amount('0070'), amount('-0100'), amount(-5), amount(NULL),
                      amount_format(amount(1500), 3), amount_format(amount(-5), 3), amount_format(amount(100), 0),
                      amount_format(amount(0), 18), 'amount_sum(' -- amount_sum("""
    expected = (
        "0",
        "70",
        "-100",
        "-5",
        None,
        "1.5",
        "-0.005",
        "100",
        "0",
        "amount_sum(",
    )
    assert run_exact_sql(spark, query).first() == expected
    for invalid_expr, message in (
        ("amount('1e3')", "not an integer"),
        ("amount_sum(amount(repeat('9', 169)))", "168 digits"),
    ):
        with pytest.raises(Exception, match=message):
            run_exact_sql(spark, f"SELECT {invalid_expr}").collect()


def test_views_reflect_new_commits_and_never_round_sums(spark, warehouse, capsys):
    warehouse.create(EVENTS)
    view = MaterializedView(
        warehouse,
        "totals",
        make_transfers_df(spark).schema,
        {"contract": col("contract")},
        ["value"],
    )
    console = SqlConsole(warehouse)
    query = "SELECT max(value), amount_sum(value) FROM evt_transfer"
    assert console.query(query).collect() == [(None, None)]
    initial_df = make_transfers_df(spark, (10**24 + 1, FEBRUARY, 1), (9, FEBRUARY, 1))
    warehouse.commit([TableWrite(EVENTS, initial_df)])
    assert console.query(query).collect() == [(str(10**24 + 1), str(10**24 + 10))]
    Warehouse(spark, warehouse.folder.root).commit(
        [TableWrite(EVENTS, make_transfers_df(spark, (10**24 + 1, FEBRUARY, -1)))]
    )
    assert console.query(query).collect() == [("9", "9")]
    view.apply(initial_df, 0)
    assert console.query("SELECT value_sum, avg_value FROM totals").collect() == [
        (str(10**24 + 10), 5e23)
    ]
    with pytest.raises(AnalysisException):
        spark.sql("SELECT sum(value) FROM evt_transfer")
    console.query(query).explain()
    plan = capsys.readouterr().out
    assert plan.count("partial_sum") > 1 and "Python" not in plan


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_monthly_report_matches_python_integers(spark, data_root, awkward, dataset):
    folder = awkward if dataset == "awkward" else str(data_root / "sf0.01")
    monthly_values = defaultdict(list)
    live_rows_query = """SELECT contract, strftime(make_timestamp(epoch_us(block_time)), '%Y%m')::INT, value
              FROM (SELECT * EXCLUDE (sign) FROM evt_transfer GROUP BY ALL HAVING sum(sign) > 0)"""
    for *group_key, value in connect_duckdb(folder).sql(live_rows_query).fetchall():
        monthly_values[*group_key].append(int(value))

    def summarize(values):
        total = sum(values)
        stats = (
            total,
            min(values),
            max(values),
            median_low(values),
            total // len(values),
        )
        return (
            len(values),
            *map(str, stats),
            str(max(values) * 10**18 // total) if total else None,
        )

    expected = [
        (*group_key, *summarize(values))
        for group_key, values in sorted(monthly_values.items())
    ]
    assert sorted(sql_exact_amounts(spark, folder).collect()) == expected
