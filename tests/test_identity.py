from collections import defaultdict
from datetime import date
from random import Random

import pytest

from posmart.operators.id_graph import (
    resolve_id_chains,
    find_identity_groups,
    build_resolved_id_map,
)
from posmart.operators.identity import build_id_map, build_two_hop_map
from posmart.plans.restate import restate_staged_sales
from tests.builders import count_rows, id_changes, make_sale_line, write_staging_sales


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ([(1, 2), (1, 3), (1, 3)], {1: 3}),
        ([(1, 9), (1, 10)], {1: 9}),
        ([(1, 2), (2, 3), (3, 4)], {1: 3, 2: 4, 3: 4}),
        ([(1, 2), (2, 1)], {1: 1, 2: 2}),
        ([(1, 2), (2, 3), (3, 1)], {1: 3, 2: 1, 3: 2}),
    ],
)
def test_id_map_picks_lexicographic_max_and_follows_one_extra_hop(
    spark, changes, expected
):
    expected_pairs = {
        (str(old_id), str(new_id)): 1 for old_id, new_id in expected.items()
    }
    assert (
        count_rows(build_id_map(id_changes(spark, *changes)), "old_id", "new_id")
        == expected_pairs
    )
    assert count_rows(build_two_hop_map(id_changes(spark, *changes))) == expected_pairs


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_restatement_rewrites_only_affected_partitions_without_duplicating_rows(
    spark, warehouse, max_broadcast
):
    before = write_staging_sales(
        warehouse,
        make_sale_line(),
        make_sale_line(),
        make_sale_line(member="01", delivery_date=date(2024, 7, 1)),
    )
    id_map_df = build_id_map(id_changes(spark, (1, 2, "x"), (1, 2, "y"), ("01", "01")))
    after = restate_staged_sales(warehouse, id_map_df, max_broadcast)
    assert count_rows(after.read(), "member") == {"2": 2, "01": 1}
    assert after.parts["2024-07-01"] == before.parts["2024-07-01"]


def test_restatement_with_resolved_id_map_is_idempotent(spark, warehouse):
    write_staging_sales(
        warehouse, make_sale_line(member="1"), make_sale_line(member="7")
    )
    id_map_df = build_resolved_id_map(
        id_changes(spark, (1, 2), (2, 3), (3, 4), (4, 4), (7, 8), (8, 9), (9, 8))
    )
    restated_table = restate_staged_sales(warehouse, id_map_df)
    assert count_rows(restated_table.read(), "member") == {"4": 1, "7": 1}
    assert restate_staged_sales(warehouse, id_map_df) == restated_table


@pytest.fixture(scope="module")
def tangle():
    """Return ID changes forming a long chain, a long path into a cycle, cycles of various lengths, a star and random edges."""
    rng = Random(7)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [(f"tail{n + 1}", f"tail{n}") for n in range(400)] + [("tail0", "ring3-0")]
    edges += [
        (f"ring{k}-{n}", f"ring{k}-{(n + 1) % k}")
        for k in (1, 2, 3, 4, 16, 70)
        for n in range(k)
    ]
    edges += [(f"ray{n}", "hub") for n in range(200)]
    return edges + [
        (str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(200)
    ]


def test_resolve_id_chains_matches_sequential_traversal(spark, tangle):
    successors = dict(sorted(tangle))

    def traverse_chain(start_id):
        current_id, visited = start_id, set()
        while successors.get(current_id, current_id) != current_id:
            if current_id in visited:
                return (
                    start_id,
                    "in_cycle" if current_id == start_id else "into_cycle",
                    None,
                    None,
                    None,
                )
            visited.add(current_id)
            current_id = successors[current_id]
        return start_id, "settles", current_id, len(visited), (len(visited) + 1) // 2

    assert count_rows(resolve_id_chains(id_changes(spark, *tangle))) == dict.fromkeys(
        map(traverse_chain, successors), 1
    )


def test_identity_groups_match_connected_components(spark, tangle):
    expected = {node: frozenset([node]) for edge in tangle for node in edge}
    for old_id, new_id in tangle:
        component = expected[old_id] | expected[new_id]
        expected.update(dict.fromkeys(component, component))
    actual = defaultdict(list)
    for member_id, group_key in find_identity_groups(
        id_changes(spark, *tangle)
    ).collect():
        actual[group_key].append(member_id)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
