from random import Random

import pytest

from posmart.llm.decontamination import (
    LeakFinder,
    LeakRule,
    drop_contaminated,
    find_leaks,
)
from posmart.session import create_small_df
from tests.builders import count_rows, expected_counts
from tests.llm.corpus import (
    build_documents_df,
    edit_distance,
    apply_random_edits,
    prose,
    generate_words,
)

# Synthetic benchmark items.
QUESTION = "Which street of the made-up town is the longest?"
RIDDLE = "Three invented birds sit on two invented wires and sing."


def build_benchmark_df(spark, *items):
    return create_small_df(spark, items, "item_id long, text string")


def test_matches_are_valid_and_meet_target_recall_against_brute_force_alignment():
    rng, rule = Random(1), LeakRule()
    vocabulary = generate_words(rng, 300)
    items = [rng.choices(vocabulary, k=rng.randint(7, 60)) for _ in range(25)]
    max_edits = [len(item) * 15 // 100 for item in items]
    injected = [
        (item_id, max_edits[item_id] + delta)
        for item_id in range(25)
        for delta in [0] * 16 + [2, 3, -max_edits[item_id]]
    ]
    texts = [
        [
            *rng.choices(vocabulary, k=rng.randint(0, 20)),
            *apply_random_edits(rng, items[item_id], edits, vocabulary),
            "end",
        ]
        for item_id, edits in injected
    ]
    leaks_per_text = LeakFinder(list(enumerate(map(" ".join, items))), rule).search(
        list(map(" ".join, texts))
    )
    detected = []
    for (item_id, _), text, leaks in zip(injected, texts, leaks_per_text, strict=True):
        distance = edit_distance(items[item_id], text, anywhere=True)
        for matched_id, edits, start, end in leaks:
            assert matched_id == item_id and distance <= edits <= max_edits[item_id]
            assert (
                edit_distance(items[item_id], " ".join(text)[start:end].split())
                == edits
            )
        assert leaks or distance > 0
        detected += [bool(leaks)] * (0 < distance <= max_edits[item_id])
    assert len(detected) > 350 and sum(detected) >= rule.recall * len(detected)


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(block_bytes=50)], ids=["one block", "several blocks"]
)
def test_handles_edge_case_documents_and_benchmark_items(spark, rule):
    benchmark_df = build_benchmark_df(
        spark,
        (1, QUESTION),
        (1, QUESTION),
        (None, RIDDLE),
        (2, None),
        (3, ""),
        (4, "too short"),
    )
    long_text = prose(Random(2), 200_000)
    reformatted = "WHICH  STREET of the made up town,\nis the longest"
    rows = [
        *((1, None), (2, ""), (3, "too short"), (4, QUESTION[:30]), (5, long_text)),
        *((6, f"{long_text} {QUESTION}"), (None, f"Straße: {reformatted}")),
        *[(7, f"{RIDDLE} {RIDDLE}")] * 2,
        (8, f"{RIDDLE.replace('two', 'four')} {QUESTION}"),
    ]
    results = find_leaks(build_documents_df(spark, rows), benchmark_df, rule).collect()
    assert expected_counts(
        *((row.doc_id, row.contaminated, *map(tuple, row.leaks)) for row in results)
    ) == expected_counts(
        *((doc_id, False) for doc_id in (1, 2, 4, 5)),
        (3, True, (4, 0, 0, len("too short"))),
        (6, True, (1, 0, len(long_text) + 1, len(long_text) + len(QUESTION))),
        (None, True, (1, 0, 8, 8 + len(reformatted))),
        *[(7, True, (None, 0, 0, len(RIDDLE) - 1))] * 2,
        (
            8,
            True,
            (None, 1, 0, len(RIDDLE)),
            (1, 0, len(RIDDLE) + 2, len(RIDDLE) + len(QUESTION) + 1),
        ),
    )


def test_drops_only_contaminated_documents(spark):
    docs = build_documents_df(spark, [(1, None), (2, f"Quiz. {QUESTION}"), (3, RIDDLE)])
    assert count_rows(
        drop_contaminated(docs, build_benchmark_df(spark, (1, QUESTION)))
    ) == expected_counts((1, None), (3, RIDDLE))
    assert count_rows(drop_contaminated(docs, build_benchmark_df(spark))) == count_rows(
        docs
    )


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(max_edit_share=0.3)])
def test_short_items_require_exact_match(rule):
    items = [
        " ".join(f"w{item_id}x{pos}" for pos in range(item_id % 4 + 1))
        for item_id in range(200)
    ]
    finder = LeakFinder([(-1, "?!"), *enumerate(items), (-2, QUESTION)], rule)
    matches = finder.search([f"Quiz: {item.upper()}, and so on." for item in items])
    assert matches == [
        [(item_id, 0, 6, 6 + len(item))] for item_id, item in enumerate(items)
    ]
    assert not any(finder.search([f"Quiz: {item}z?!" for item in items]))


def test_does_not_match_across_document_boundaries():
    assert LeakFinder([(1, QUESTION)], LeakRule()).search(
        [QUESTION[:24], QUESTION[24:]]
    ) == [[], []]
