from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import col, unix_seconds

from chaintally.functions import times
from chaintally.functions.names import snake_case, snake_case_column
from tests.chain import FEBRUARY, make_df, utc_datetime


def test_calendar_keys_are_utc(spark):
    df = make_df(
        spark,
        "time timestamp",
        [(utc_datetime(FEBRUARY - 1),), (utc_datetime(FEBRUARY),), (utc_datetime(-1),)],
    )
    keys = [times.utc_day("time"), times.utc_week("time"), times.utc_month("time")]
    assert df.select(*keys, unix_seconds(times.utc_hour("time"))).collect() == [
        (date(2024, 1, 31), date(2024, 1, 29), 202401, FEBRUARY - 3600),
        (date(2024, 2, 1), date(2024, 1, 29), 202402, FEBRUARY),
        (date(1969, 12, 31), date(1969, 12, 29), 196912, -3600),
    ]


def test_parse_unix_time_accepts_supported_formats_and_returns_null_otherwise(spark):
    valid = {
        "1706745600": FEBRUARY,
        "999999999": 999_999_999,
        "2024-02-01 00:00:00": FEBRUARY,
        "2024-02-01T00:00:01.999Z": FEBRUARY + 1,
        "2024-02-01T05:45:00+05:45": FEBRUARY,
        "2024-01-31T13:00:00.5-11:00": FEBRUARY,
        "1969-12-31T23:59:59.999Z": -1,
    }
    invalid = [
        None,
        "",
        "12345678",
        "2024-02-01",
        "2023-02-29T00:00:00",
        "2024-02-01T24:00:00",
        "1706745600\n",
    ]
    df = make_df(spark, "text string", [(text,) for text in [*valid, *invalid]])
    parsed_df = df.select("text", times.parse_unix_time(col("text")))
    assert dict(parsed_df.collect()) == valid | dict.fromkeys(invalid)


def test_unix_time_treats_naive_datetimes_as_utc():
    assert times.unix_time(datetime(2024, 2, 1, microsecond=999_999)) == FEBRUARY
    assert (
        times.unix_time(datetime(2024, 2, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == FEBRUARY
    )


def test_snake_case_is_the_same_in_python_and_in_spark(spark):
    expected = {
        "fromDelegate": "from_delegate",
        "DelegateChanged": "delegate_changed",
        "tokenID": "token_i_d",
        "_merkleRoot": "merkle_root",
        "_From": "_from",
        "ÜberNote": "über_note",
        "": "",
    }
    assert {name: snake_case(name) for name in expected} == expected
    df = make_df(spark, "name string", [(name,) for name in expected])
    assert dict(df.select("name", snake_case_column("name")).collect()) == expected
