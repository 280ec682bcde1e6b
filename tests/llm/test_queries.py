"""Validate the corpus queries on full tables against reference SQL, plain Python or ground-truth labels."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from posmart.llm import queries, statements
from tests.builders import count_rows, expected_counts
from tests.sql_check import assert_same_rows


@pytest.fixture(scope="module")
def table(medium_extract):
    return lambda name: pq.read_table(f"{medium_extract}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.exact_copies, statements.EXACT_COPIES_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["near duplicates", "exact copies", "archived pages"],
)
def test_query_matches_reference_sql(spark, medium_extract, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_extract}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, medium_extract).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )


def test_tokenization_round_trips_every_document(spark, medium_extract, table):
    assert count_rows(queries.sampled_pieces(spark, medium_extract), "round_trip") == {
        True: len(table("documents"))
    }


def test_line_dedup_removes_all_duplicates_and_keeps_most_distinct_lines(
    spark, medium_extract, table
):
    def count_lines(rows) -> Counter:
        return Counter(
            line
            for row in rows
            for line in map(str.strip, row["text"].split("\n"))
            if line
        )

    before = count_lines(table("documents"))
    after = count_lines(queries.deduplicated_lines(spark, medium_extract).collect())
    assert max(before.values()) > 1 and set(after.values()) == {1}
    assert after.keys() <= before.keys() and len(after) > 0.98 * len(before)


def test_main_text_matches_article_element(spark, medium_extract, table):
    def extract_article(page_html: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.split("</?article>", page_html)[1])
            ).split()
        )

    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in table("pages")
    ]
    assert count_rows(queries.page_articles(spark, medium_extract)) == expected_counts(
        *expected
    )


def test_assigns_each_document_a_unique_slot_across_forty_balanced_shards(
    spark, medium_extract, table
):
    texts = {doc["doc_id"]: doc["text"].encode() for doc in table("documents")}
    rows = queries.balanced_shards(spark, medium_extract).collect()
    assert expected_counts(
        *((*row[:4], row.grown_shard) for row in rows)
    ) == expected_counts(
        *(
            (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
            for doc_id, text in texts.items()
        )
    )
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(i, 40) for i in range(len(texts))
    ]


def test_exact_leaks_match_normalized_substring_search(spark, medium_extract, table):
    def normalize_text(row) -> str:
        return f" {' '.join(re.findall(r'\w+', row['text'].casefold()))} "

    items = {item["item_id"]: normalize_text(item) for item in table("benchmark")}
    docs = {doc["doc_id"]: normalize_text(doc) for doc in table("documents")}
    expected = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in docs.items()
    }
    rows = queries.benchmark_leaks(spark, medium_extract).collect()
    assert {
        row.doc_id: [leak.item_id for leak in row.leaks if not leak.edits]
        for row in rows
    } == expected
    assert (
        0
        < sum(row.contaminated for row in rows)
        <= 1.2 * sum(map(bool, expected.values()))
    )


def test_identifies_language_of_held_out_documents(spark, medium_extract, table):
    held_out = {
        doc["doc_id"]: doc["lang"]
        for doc in table("documents")
        if zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1
    }
    rows = [
        row
        for row in queries.predicted_languages(spark, medium_extract).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in rows} == held_out.keys()
    assert sum(row.lang_pred == held_out[row.doc_id] for row in rows) >= 0.99 * len(
        held_out
    )


def test_toxicity_predictions_match_labels(spark, medium_extract, table):
    predictions = dict(
        queries.toxicity_grades(spark, medium_extract)
        .select("doc_id", "toxic")
        .collect()
    )
    assert len(predictions) == len(table("documents"))
    assert sum(
        predictions[label["doc_id"]] == label["toxic"] for label in table("labels")
    ) >= 0.98 * len(table("labels"))
