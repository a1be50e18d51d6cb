from hypothesis import example, given, settings
from hypothesis import strategies as st

from chaintally.functions import words
from chaintally.functions.sqltext import case_by, literal
from tests.chain import MAX_UINT256, make_df

POWERS = [2**bits for bits in range(256)] + [10**digits for digits in range(78)]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(0, MAX_UINT256), min_size=20, max_size=100))
@example([MAX_UINT256, MAX_UINT256 - 1, *POWERS, *(power - 1 for power in POWERS)])
def test_converts_between_words_and_decimal_strings(spark, numbers):
    df = make_df(
        spark, "word string, digits string", [(f"{n:064x}", str(n)) for n in numbers]
    )
    converted_df = df.selectExpr(
        words.word_to_decimal("word"),
        words.word_to_decimal("upper(word)"),
        words.decimal_to_word("digits"),
        words.decimal_to_word("lpad(digits, 99, '0')"),
    )
    assert converted_df.collect() == [
        (str(n), str(n), f"{n:064x}", f"{n:064x}") for n in numbers
    ]


def evaluate_sql_on_texts(spark, sql, texts):
    return dict(
        make_df(spark, "text string", [(text,) for text in texts])
        .selectExpr("text", sql)
        .collect()
    )


def test_is_hex_requires_prefix_and_whole_bytes(spark):
    valid = ["0x", "0x00", "0xaBcD"]
    invalid = [None, "", "00", "0X00", "0x0", "0x0g", "0x0\n", "0xé", " 0x0", "0x-1"]
    assert evaluate_sql_on_texts(spark, words.is_hex("text"), valid + invalid) == {
        text: text in valid for text in valid + invalid
    }


def test_is_uint_requires_ascii_digits_within_bit_width(spark):
    valid = ["0", "255", "000255", "99"]
    invalid = [None, "", "256", "1000", "-1", "+1", "1.0", "1\n", " 1", "٣"]
    assert evaluate_sql_on_texts(spark, words.is_uint("text", 8), valid + invalid) == {
        text: text in valid for text in valid + invalid
    }


def test_generated_sql_escapes_special_characters_in_keys(spark):
    keys = ["it's", "back\\slash", "${spark.app.name}", "plain"]
    sql = case_by("text", {key: literal(key * 2) for key in keys})
    assert evaluate_sql_on_texts(spark, sql, keys) == {key: key * 2 for key in keys}
