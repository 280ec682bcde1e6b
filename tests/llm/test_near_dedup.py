import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import explode, lit, sequence

from posmart.llm import sketches, tiles
from posmart.llm.components import connected_components
from posmart.llm.near_dedup import (
    NearDuplicateRule,
    drop_near_duplicates,
    find_near_duplicates,
)
from posmart.session import ScratchSpace, create_small_df
from tests.builders import count_rows, expected_counts
from tests.llm.corpus import (
    build_documents_df,
    apply_random_edits,
    prose,
    generate_words,
)


def shingles(text: str, width: int = 5) -> set[tuple]:
    tokens = re.findall(rb"\S+", text.encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_near_dedup(texts: list[str]):
    sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 0 < 4 * len(sets[a] | sets[b]) <= 5 * len(sets[a] & sets[b])
    ]
    return expected_counts(
        *(
            (doc_id, len(sets[doc_id]), min_id, doc_id == min_id)
            for doc_id, min_id in find_connected_components(sets, edges).items()
        )
    )


@pytest.mark.parametrize("block_members", [tiles.BLOCK_MEMBERS, 3])
def test_duplicate_groups_match_brute_force(spark, block_members):
    rng = Random(1)
    vocabulary, original, boilerplate, passage = (
        generate_words(rng, num_words) for num_words in (500, 120, 90, 200)
    )
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 4), vocabulary)
        for _ in range(70)
    ]
    texts += [boilerplate + generate_words(rng, rng.randint(4, 30)) for _ in range(50)]
    texts += [passage[start : start + 100] for start in range(0, 100, 8)]
    texts += [generate_words(rng, rng.randint(1, 150)) for _ in range(30)]
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]
    result_df = find_near_duplicates(
        build_documents_df(spark, enumerate(texts)),
        NearDuplicateRule(block_members=block_members),
    )
    assert count_rows(result_df) == brute_force_near_dedup(texts)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rng = Random(2)
    at_threshold = generate_words(rng, 104)
    below_threshold = generate_words(rng, 104)
    long_text = prose(rng, 200_000)
    rows = [
        *(
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "One  two"),
            (5, "one\x0btwo\n"),
            (None, "one two"),
            (6, "one"),
        ),
        *((7, "É"), (8, "é"), (9, "repeated row"), (9, "repeated row"), (9, "one")),
        *(
            (10, " ".join(at_threshold)),
            (11, " ".join(at_threshold[:84])),
            (12, " ".join(below_threshold)),
            (13, " ".join(below_threshold[:83])),
        ),
        *(
            (14, long_text),
            (15, f"{long_text} more"),
            (16, long_text[: len(long_text) // 2]),
        ),
    ]
    assert count_rows(
        find_near_duplicates(build_documents_df(spark, rows))
    ) == expected_counts(
        *((1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)),
        *((4, 1, 4, True), (5, 1, 4, False), (None, 1, 4, False), (6, 1, 6, True)),
        *(
            (7, 1, 7, True),
            (8, 1, 8, True),
            (9, 1, 9, True),
            (9, 1, 9, True),
            (9, 1, 6, False),
        ),
        *(
            (10, 100, 10, True),
            (11, 80, 10, False),
            (12, 100, 12, True),
            (13, 79, 13, True),
        ),
        *(
            (14, 199_996, 14, True),
            (15, 199_997, 14, False),
            (16, len(shingles(rows[-1][1])), 16, True),
        ),
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = prose(Random(3), 100)
    rows = [
        (2, text),
        (2, text),
        (None, text),
        (3, f"{text} more"),
        (4, "other"),
        (4, "other"),
        (5, None),
        (6, None),
    ]
    assert count_rows(
        drop_near_duplicates(build_documents_df(spark, rows))
    ) == expected_counts((2, text), (4, "other"), (5, None), (6, None))


def test_union_sketch_gives_unbiased_jaccard_estimate():
    rng = Random(4)
    texts = [generate_words(rng, 504) for _ in range(300)]
    left, right = (
        pc.list_slice(
            sketches.build_shingle_sets(
                pa.array([" ".join(text[span]) for text in texts]), 5
            ),
            0,
            64,
        )
        for span in (slice(0, 404), slice(100, None))
    )
    intersection, union = sketches.union_sketch_counts(
        sketches.to_padded_matrix(left, 64), sketches.to_padded_matrix(right, 64)
    )
    assert set(union) == {64}
    assert np.mean(intersection / union) == pytest.approx(300 / 500, abs=0.01)


def test_group_sharing_many_candidate_lists_is_tiled_once_in_small_blocks(spark):
    key_col = explode(sequence(lit(1), lit(30))).alias("key")
    entries_df = (
        spark.range(5000)
        .selectExpr("id member", "true indexed", "1 weight")
        .select("*", key_col)
    )
    with ScratchSpace(spark, "test") as scratch:
        tiled_df = tiles.build_initial_tiles(
            tiles.build_candidate_lists(entries_df, 100, scratch)
        )
        tile_sizes = list(count_rows(tiled_df, "key", "tile").values())
    assert 5000 < sum(tile_sizes) < 5500 and max(tile_sizes) < 150


def test_finds_connected_components_when_edges_span_multiple_tasks(spark):
    nodes = Random(5).sample(range(-1000, 1000), 120)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((nodes[60], leaf) for leaf in nodes[61:118]),
        tuple(nodes[118:]),
    ]
    with ScratchSpace(spark, "test") as scratch:
        component_by_node = dict(
            connected_components(
                create_small_df(spark, edges, "a long, b long"), scratch, 40
            ).collect()
        )
    assert len(component_by_node) == 120 and len(set(component_by_node.values())) == 3
    assert find_connected_components(
        nodes, component_by_node.items()
    ) == find_connected_components(nodes, edges)
