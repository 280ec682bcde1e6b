from random import Random

import corpus_pipeline
from posmart.llm.pieces import decode_pieces, load_vocabulary
from posmart.session import create_small_df
from tests.builders import count_rows, expected_counts
from tests.llm.corpus import prose


def test_each_stage_removes_injected_bad_data_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = Random(1)
    clean_docs = [
        (prose(rng, 150, language), language) for language in ("aa", "bb") * 10
    ]
    boilerplate, benchmark_item, unique_line_a, unique_line_b = (
        prose(rng, 20) for _ in range(4)
    )
    injected_docs = {
        100: None,
        101: "1234 5678",
        102: f"{boilerplate}\n{unique_line_a}",
        103: f"{unique_line_b}\n{boilerplate}!",
        104: clean_docs[0][0],
        105: f"{clean_docs[2][0]} {prose(rng, 5)}",
        106: f"{prose(rng, 60)} {benchmark_item.upper()} {prose(rng, 60)}",
    }
    rows = [
        (doc_id, text, language, "s", 0)
        for doc_id, (text, language) in enumerate(clean_docs)
    ]
    rows += [
        rows[5],
        *((doc_id, text, None, None, None) for doc_id, text in injected_docs.items()),
    ]
    docs = create_small_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_small_df(
        spark, [(0, benchmark_item)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = {doc_id: text for doc_id, (text, _) in enumerate(clean_docs)} | {
        102: injected_docs[102],
        103: unique_line_b,
    }
    assert result_df.columns == [*docs.columns, "piece_ids"]
    assert count_rows(
        decode_pieces(result_df, load_vocabulary()), "doc_id", "text", "n_chars"
    ) == expected_counts(
        *((doc_id, text, len(text)) for doc_id, text in expected.items())
    )
