"""Item pairs are shuffled as per-item partner arrays, except for high-frequency items."""

from collections import Counter
from itertools import combinations
from random import Random

from posmart.operators import pairs
from posmart.session import create_small_df
from tests.builders import count_rows
from tests.plans import count_column_shuffles


def test_pair_counts_are_correct_for_high_frequency_and_regular_items(
    spark, monkeypatch
):
    monkeypatch.setattr(pairs, "MAX_PAIRS_OF_ITEM", 100, raising=False)
    rng = Random(6)
    items = [f"item{n}" for n in range(20)]
    baskets = [
        sorted(["bag", *rng.sample(items, rng.randint(0, 5))]) for _ in range(80)
    ]
    rows = [
        (receipt_id, item)
        for receipt_id, basket in enumerate(baskets)
        for item in basket
    ]

    pairs_df, _ = pairs.find_frequent_pairs(
        create_small_df(spark, rows, "receipt int, item string"), ["receipt"], 2
    )
    expected_pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert count_column_shuffles(pairs_df, "partners") == 1
    assert count_rows(pairs_df, "item_a", "item_b", "pair_count") == {
        (*pair, n): 1 for pair, n in expected_pair_counts.items() if n >= 2
    }
