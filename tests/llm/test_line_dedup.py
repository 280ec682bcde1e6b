from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from posmart.llm import tiles
from posmart.llm.edit_distance import within_edits
from posmart.llm.line_dedup import dedup_lines, strip_repeated_lines
from posmart.llm.segments import LineRule
from tests.builders import count_rows, expected_counts
from tests.llm.corpus import (
    build_documents_df,
    edit_distance,
    apply_random_edits,
    prose,
    generate_words,
)


def by_the_full_table(first: str, second: str, limit: int) -> bool:
    return edit_distance(first, second) <= limit


def brute_force_line_dedup(
    texts: list[str], rule: LineRule, within_distance=by_the_full_table
) -> list[list[int]]:
    def is_duplicate(first: str, second: str) -> bool:
        limit = min(
            max(min(len(first), len(second)) // rule.segment_chars - 1, 0),
            rule.max_edits,
        )
        limit *= min(len(first), len(second)) >= rule.min_chars
        return abs(len(first) - len(second)) <= limit and within_distance(
            first, second, limit
        )

    seen_lines = []
    removed_lines = [[] for _ in texts]
    for text, line_numbers in zip(texts, removed_lines):
        for line_number, line in enumerate(map(str.strip, text.split("\n"))):
            if line:
                line_numbers += [line_number] * any(
                    is_duplicate(line, seen_line) for seen_line in seen_lines
                )
                seen_lines.append(line)
    return removed_lines


@settings(max_examples=1000, deadline=None, database=None)
@given(st.text("ab𠮷", max_size=14), st.text("ab𠮷", max_size=14), st.integers(0, 8))
def test_banded_edit_distance_matches_full_matrix(first, second, limit):
    assert within_edits(first, second, limit) == by_the_full_table(first, second, limit)


@pytest.mark.parametrize(
    "rule",
    [LineRule(), LineRule(max_edits=5, segment_chars=6, min_chars=1, block_members=2)],
)
def test_removed_lines_match_brute_force(spark, rule):
    rng = Random(1)
    originals = [
        prose(rng, 20)[:length] for length in (9, 13, 23, 25, 35, 37, 47, 49, 60, 72)
    ]
    lines = [
        "".join(apply_random_edits(rng, line, rng.randint(0, 5), "aé𠮷 "))
        for line in originals * 24
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    rows = sorted(
        dedup_lines(build_documents_df(spark, enumerate(texts)), rule).collect()
    )
    assert [row.removed_lines for row in rows] == brute_force_line_dedup(texts, rule)
    for row, text in zip(rows, texts, strict=True):
        assert row.text == "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if n not in row.removed_lines
        )


def test_prunes_candidates_with_shared_phrase_without_missing_duplicates(
    spark, monkeypatch
):
    rng, rule = Random(3), LineRule(block_members=4)
    urls = [f"https://made-up.example/{rng.randbytes(15).hex()}" for _ in range(800)]
    lines = urls + [
        "".join(apply_random_edits(rng, line, rng.randint(2, 4), "xyz"))
        for line in urls[:60]
    ]
    lines += [
        f"This is page {page_number} of a made-up book that has many pages."
        for page_number in range(140)
    ]
    rng.shuffle(lines)
    candidate_counts = []
    original_for_each_tile = tiles.for_each_tile

    def spy_for_each_tile(tiled_df, *args):
        candidate_counts.append(tiled_df.count())
        return original_for_each_tile(tiled_df, *args)

    monkeypatch.setattr(tiles, "for_each_tile", spy_for_each_tile)
    rows = sorted(
        dedup_lines(build_documents_df(spark, enumerate(lines)), rule).collect()
    )
    assert [row.removed_lines for row in rows] == brute_force_line_dedup(
        lines, rule, within_edits
    )
    assert sum(candidate_counts) < 3 * len(lines)


def test_removes_long_lines_that_differ_by_one_word(spark):
    rng, lines, expected = Random(4), [], []
    for num_words in (19, 20, 21, 39, 40, 41, 3000):
        for pos in (0, num_words // 2 - 1, num_words // 2, num_words - 1):
            for num_deleted, inserted in (
                (1, ["REPLACEMENT"]),
                (0, ["ADDITION"]),
                (1, []),
            ):
                original = generate_words(rng, num_words)
                edited = [*original[:pos], *inserted, *original[pos + num_deleted :]]
                lines += [" ".join(original), " ".join(edited)]
                expected += [[], [0] * (min(num_words, len(edited)) >= 20)]
    prefix = prose(rng, 40)
    distinct_lines = [
        f"{prefix} FIRST ENDING",
        f"{prefix} OTHER CLOSE",
        f"{prefix} {'x' * 999}",
        f"{prefix} {'y' * 999}",
    ]
    rows = sorted(
        dedup_lines(
            build_documents_df(spark, enumerate(lines + distinct_lines))
        ).collect()
    )
    assert [row.removed_lines for row in rows] == expected + [[]] * len(distinct_lines)


def test_detects_long_word_substitution_among_lines_with_shared_prefix(spark):
    rng = Random(5)
    prefix = prose(rng, 14)
    suffixes = [prose(rng, 8) for _ in range(300)]
    lines = [
        f"{prefix} {rng.randbytes(20).hex()} {suffix}"
        for suffix in suffixes + suffixes[:20]
    ]
    rows = sorted(
        dedup_lines(
            build_documents_df(spark, enumerate(lines)), LineRule(block_members=4)
        ).collect()
    )
    assert [row.removed_lines for row in rows] == [[]] * 300 + [[0]] * 20


def test_handles_edge_case_rows(spark):
    notice = "All made-up rights reserved."
    long_text = prose(Random(2), 200_000)
    rows = [
        *(
            (None, notice),
            (1, None),
            (2, ""),
            (3, f"short\n\nshort\n{notice}\n  {notice}\r\n"),
        ),
        *((4, "a row that comes twice"), (4, "a row that comes twice")),
        *(
            (5, long_text),
            (6, f"head\n{long_text[:500_000]}?{long_text[500_000:]}"),
            (7, f"{long_text} and four more words"),
        ),
    ]
    result_df = dedup_lines(build_documents_df(spark, rows)).selectExpr(
        "doc_id", "text", "string(removed_lines)"
    )
    assert count_rows(result_df) == expected_counts(
        *(
            (None, "", "[0]"),
            (1, None, "[]"),
            (2, "", "[]"),
            (3, f"short\n\n{notice}\n", "[2, 4]"),
        ),
        *((4, "a row that comes twice", "[]"), (4, "a row that comes twice", "[]")),
        *((5, long_text, "[]"), (6, "head", "[1]"), (7, rows[-1][1], "[]")),
    )


def test_drops_only_documents_emptied_by_dedup(spark):
    line = "the same line everywhere"
    rows = [(1, line), (2, f"{line}\n \n"), (3, f"{line}\nown"), (4, " "), (5, None)]
    assert count_rows(
        strip_repeated_lines(build_documents_df(spark, rows))
    ) == expected_counts((1, line), (3, "own"), (4, " "), (5, None))


def test_removes_exact_duplicate_short_lines_and_drops_fully_duplicated_documents(
    spark,
):
    text = "Hello.\n\na line of ordinary length\nx"
    rows = [(1, text), (2, text), (3, "Hello!\n\n Hello. \nx\ny")]
    assert count_rows(
        strip_repeated_lines(build_documents_df(spark, rows))
    ) == expected_counts((1, text), (3, "Hello!\n\ny"))


def test_rejects_segments_too_short_for_max_edits():
    with pytest.raises(ValueError, match="max_edits"):
        LineRule(max_edits=5, segment_chars=4)
