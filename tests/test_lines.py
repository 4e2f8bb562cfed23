"""Tests for line tokenization and item ID parsing."""

import pytest
from pyspark.errors import PySparkException

from pannier import parse_item_ids, split_items
from pannier.operators.lines import check_item_ids
from tests.support import create_baskets_df, collect_ordered_column


@pytest.mark.parametrize(
    ("line", "regex", "as_java_does", "without_empties"),
    [
        ("a,b,,", ",", ["a", "b"], ["a", "b"]),
        ("a,,a,", ",", ["a", "", "a"], ["a", "a"]),
        (" a  b", " ", ["", "a", "", "b"], ["a", "b"]),
        (" a \t b ", r"\s+", ["", "a", "b"], ["a", "b"]),
        ("", " ", [""], []),
        ("   ", " ", [], []),
        ("a.b", ".", [], []),
        ("abc", "", ["a", "b", "c"], ["a", "b", "c"]),
    ],
)
def test_split_items(spark, line, regex, as_java_does, without_empties):
    lines_df = spark.sql("SELECT ? AS line", [line])
    assert (
        split_items(lines_df, regex, keep_empty=True).first()["items"] == as_java_does
    )
    assert split_items(lines_df, regex).first()["items"] == without_empties


def test_parse_item_ids_preserves_order_and_duplicates(spark):
    tokens = [
        ["007", "+7", "-0", "7"],
        [],
        [str(2**63 - 1), str(-(2**63))],
        ["0" * 40 + "1"],
    ]
    parsed_df = parse_item_ids(create_baskets_df(spark, tokens))
    assert collect_ordered_column(parsed_df) == [
        [7, 7, 0, 7],
        [],
        [2**63 - 1, -(2**63)],
        [1],
    ]


def test_check_item_ids_reports_first_invalid_token(spark):
    # Synthetic malformed tokens of the kinds that a plain cast does not reject.
    invalid_tokens = [
        "x",
        "3.0",
        "1e3",
        str(2**63),
        " 7",
        "7\n",
        "7\x0b",
        "\xa07",
        "+",
        "1-2",
        "--1",
        "",
    ]
    checked_df = check_item_ids(
        create_baskets_df(spark, [["1", token, "later"] for token in invalid_tokens])
    )
    assert collect_ordered_column(checked_df, "bad_token") == invalid_tokens
    assert collect_ordered_column(checked_df) == [None] * len(invalid_tokens)


def test_parse_item_ids_raises_on_invalid_token(spark):
    with pytest.raises(PySparkException, match="not a 64-bit integer id: 'x'"):
        parse_item_ids(create_baskets_df(spark, [["1", "x"]])).collect()
