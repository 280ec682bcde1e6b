import hashlib
import re
from collections import defaultdict
from random import Random

import pytest

from posmart.llm.bloom import MAX_FILTER_BYTES
from posmart.llm.exact_dedup import drop_exact_copies, find_exact_copies
from tests.builders import count_rows, expected_counts
from tests.llm.corpus import build_documents_df, prose


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(rb"\s", b"", (text or "").encode())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return expected_counts(
        *(
            (
                sort_key[2],
                min(sort_keys)[2],
                len(sort_keys),
                sort_key == min(sort_keys),
                hashlib.sha256(normalized).hexdigest(),
            )
            for normalized, sort_keys in groups.items()
            for sort_key in sort_keys
        )
    )


@pytest.mark.parametrize(
    "filter_bytes", [MAX_FILTER_BYTES, 16], ids=["roomy filter", "saturated filter"]
)
def test_duplicate_groups_match_brute_force(spark, filter_bytes):
    rng = Random(1)
    originals = [prose(rng, 5) for _ in range(200)]
    long_text = prose(rng, 200_000)
    texts = [
        text.replace(" ", rng.choice(["", " ", "\t\r\n\x0b\x0c"]))
        for text in rng.choices(originals, k=300)
    ]
    texts += ["a third of all rows"] * 150 + [
        None,
        "",
        " ",
        "a\xa0b",
        "ab",
        "Ab",
        long_text,
        f"{long_text}\n",
        f"{long_text}.",
    ]
    rows = [
        *enumerate(texts),
        (None, "ab"),
        (999, "repeated row"),
        (999, "repeated row"),
    ]
    assert count_rows(
        find_exact_copies(build_documents_df(spark, rows), filter_bytes)
    ) == brute_force_exact_dedup(rows)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "ab "),
        (2, "ab "),
        (4, None),
        (5, ""),
        (6, "alone"),
    ]
    assert count_rows(
        drop_exact_copies(build_documents_df(spark, rows))
    ) == expected_counts((2, "ab "), (4, None), (6, "alone"))
