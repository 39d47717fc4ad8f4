"""Test the column functions on hand-written values and against pure Python reference implementations."""

from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netkiln.functions import arrays, images, text
from netkiln.functions.columns import integer_divide
from netkiln.runtime import create_small_df
from tests import brute_force


def evaluate(spark, expression, values, data_type):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("aB \t\r\n\f\x0b\xa0.,'-_9½٣$+éÉİßΣ😀ＡЖ\u0301"),
        min_size=10,
    )
)
def test_words_match_python_reference(spark, texts):
    expected = [brute_force.tokens(value) for value in texts]
    assert evaluate(spark, text.words("value"), texts, "string") == expected
    assert evaluate(spark, text.has_words("value"), texts, "string") == [
        bool(tokens) for tokens in expected
    ]


def test_ngrams_are_ordered_shortest_first(spark):
    assert evaluate(
        spark,
        text.ngrams("value", 3),
        [[], ["a"], ["a", "b"], ["a", "b", "a"]],
        "array<string>",
    ) == [
        [],
        ["a"],
        ["a", "b", "a b"],
        ["a", "b", "a", "a b", "b a", "a b a"],
    ]
    with pytest.raises(ValueError):
        text.ngrams("value", 0)


def test_analyzer_removes_stop_words_before_forming_ngrams(spark):
    analyzer = text.Analyzer(stop_words=["the"], longest_ngram=2)
    assert evaluate(spark, analyzer("value"), ["Good, THE good!"], "string") == [
        ["good", "good", "good good"]
    ]


def test_analyzer_accepts_custom_cleaner_and_tokenizer(spark):
    analyzer = text.Analyzer(
        cleaner=F.upper, tokenizer=lambda value: F.split(value, ";")
    )
    assert evaluate(spark, analyzer("value"), ["a b;c"], "string") == [["A B", "C"]]


def test_all_finite_is_never_null(spark):
    values = [[1.0, -2.0], None, [], [None], [1.0, None], [nan], [1.0, inf], [-inf]]
    assert (
        evaluate(spark, arrays.all_finite("value"), values, "array<double>")
        == [True] + [False] * 7
    )


def test_argmax_returns_lowest_index_on_ties(spark):
    assert evaluate(
        spark, arrays.argmax("value"), [[0.2, 0.4, 0.4], None], "array<double>"
    ) == [1, None]


def test_padding_and_masks(spark):
    padded = evaluate(
        spark,
        arrays.pad_sequences("value", 3),
        [[], [2, 5], [1, 2, 3, 4]],
        "array<int>",
    )
    assert padded == [[0, 0, 0], [2, 5, 0], [1, 2, 3]]
    assert evaluate(spark, arrays.feature_mask("value", 4), [2], "int") == [
        [1, 1, 0, 0]
    ]
    assert evaluate(spark, arrays.label_mask("value", 4), [2], "int") == [[0, 1, 0, 0]]
    assert evaluate(spark, arrays.one_hot_labels("value", 2, 2, 4), [1], "int") == [
        [0, 0, 0, 0, 0, 1, 0, 0]
    ]
    assert evaluate(
        spark, arrays.one_hot_labels("value", 2), [0, 2, -1, None], "int"
    ) == [[1, 0], None, None, None]


def test_integer_divide_is_exact_beyond_double_precision(spark):
    assert evaluate(spark, integer_divide("value", 2), [2**62 + 3], "long") == [
        2**61 + 1
    ]


def test_image_validation_errors(spark):
    values = [[0, 255], None, [1], [1, None], [1, 256], [-1, 0]]
    assert evaluate(
        spark, images.image_validation_error("value", (1, 1, 2)), values, "array<int>"
    ) == [
        None,
        "missing",
        "wrong_size",
        "null_pixel",
        "out_of_range",
        "out_of_range",
    ]


def test_reshape_pixels_nests_by_channel_row_and_column(spark):
    reshaped = evaluate(
        spark,
        images.reshape_pixels("value", (2, 2, 3)),
        [list(range(12))],
        "array<int>",
    )
    assert reshaped == [[[[0, 1, 2], [3, 4, 5]], [[6, 7, 8], [9, 10, 11]]]]


def test_pixel_packing_round_trips(spark):
    values = [[0, 127, 128, 255], [], [7]]
    assert (
        evaluate(
            spark,
            images.unpack_pixels(images.pack_pixels("value")),
            values,
            "array<int>",
        )
        == values
    )
