"""Tests for the data shuffled when ranking recommendations."""

from __future__ import annotations

from unittest.mock import patch

from basketloom.operators.learning import recommend
from tests.helpers import assert_same_rows, baskets_of


def test_ranking_uses_only_bigint_columns_and_breaks_ties_by_id(spark):
    baskets = baskets_of(
        spark, {"one": {"2", "10", "é"}, "two": {"2", "10", "é"}, "other": {"z"}}
    )
    with patch.object(
        recommend, "top_per_group", wraps=recommend.top_per_group
    ) as ranking_spy:
        recommendations_df = recommend.recommend(baskets, k=2)
    assert {dtype for _, dtype in ranking_spy.call_args.args[0].dtypes} == {"bigint"}
    assert_same_rows(
        recommendations_df,
        [("one", 1, "z"), ("two", 1, "z"), ("other", 1, "10"), ("other", 2, "2")],
    )
