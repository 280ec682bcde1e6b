"""Check that every operator and pipeline stage handles empty input and column name collisions."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from posmart.llm.decontamination import find_leaks
from posmart.llm.exact_dedup import drop_exact_copies, find_exact_copies
from posmart.llm.html_extraction import extract_main_text
from posmart.llm.language_id import fit_language_model, identify_languages
from posmart.llm.line_dedup import dedup_lines
from posmart.llm.near_dedup import find_near_duplicates
from posmart.llm.pieces import decode_pieces, encode_pieces, load_vocabulary
from posmart.llm.sharding import assign_shards
from posmart.llm.toxicity import fit_severity_model, score_toxicity
from posmart.llm.warc import read_archives, write_archives
from posmart.session import materialize, new_scratch_folder, create_small_df

ROWS = [
    (1, "bada kilo musa rite pano", "aa", None, 24),
    (2, "ütz", "bb", "s", None),
    (None, "kilo", None, "s", 4),
]
INTERNAL_COLUMN_NAMES = """
    cell copies count cutoff digest Document _document draw fields found grams group host keeper kept_rows key
    line lines mark member original passage place rank record removed span template turn verdict weight a.b
""".split()


def archived(spark, pages, _folder):
    archive_dir = new_scratch_folder(spark, "archives")
    write_archives(pages, archive_dir)
    return read_archives(spark, archive_dir)


def encoded_and_decoded(_spark, docs, _folder):
    vocabulary = load_vocabulary()
    return decode_pieces(encode_pieces(docs, vocabulary), vocabulary, "decoded")


def wrap_df_operator(operator):
    return lambda _spark, df, _folder: operator(df)


# Operator name -> (operator, columns it writes).
OPERATORS = {
    "near duplicates": (
        wrap_df_operator(find_near_duplicates),
        ["n_shingles", "component_id", "kept"],
    ),
    "pieces": (encoded_and_decoded, ["piece_ids", "decoded"]),
    "lines": (wrap_df_operator(dedup_lines), ["removed_lines"]),
    "main text": (wrap_df_operator(extract_main_text), []),
    "shards": (
        wrap_df_operator(lambda docs: assign_shards(docs, 2)),
        ["shard", "slot"],
    ),
    "leaks": (
        wrap_df_operator(lambda docs: find_leaks(docs, docs)),
        ["contaminated", "leaks"],
    ),
    "exact copies": (
        wrap_df_operator(find_exact_copies),
        ["keep_id", "group_size", "kept", "text_sha256"],
    ),
    "without copies": (wrap_df_operator(drop_exact_copies), []),
    "languages": (
        wrap_df_operator(
            lambda docs: identify_languages(docs, fit_language_model(docs))
        ),
        ["lang_pred", "score"],
    ),
    "toxicity": (
        wrap_df_operator(
            lambda docs: score_toxicity(docs, fit_severity_model(docs, docs))
        ),
        ["severity", "toxic"],
    ),
    "archives": (archived, ["file", "payload", "record_type"]),
    **{name: (stage, []) for name, stage in STAGES},
}
# These operators return only report columns and do not pass extra input columns through.
REPORTS = {"near duplicates", "exact copies", "archives"}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_returns_same_schema_for_empty_input(
    spark, small_extract, name
):
    operator, output_columns = OPERATORS[name]
    docs = create_small_df(
        spark,
        ROWS,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    wide_df = docs.selectExpr(
        "*",
        "doc_id page_id",
        "source url",
        "text html",
        "doc_id item_id",
        "doc_id grade",
    )
    input_df = materialize(
        wide_df.withColumns(
            dict.fromkeys(INTERNAL_COLUMN_NAMES + output_columns, lit("own"))
        ),
        "table",
    )
    result_df, empty_result_df = (
        operator(spark, df, small_extract)
        for df in (input_df, input_df.filter("n_chars < 0"))
    )

    rows = [row.asDict() for row in result_df.collect()]
    assert len(rows) == len(ROWS) and len(rows[0]) == len(result_df.columns)
    for row in rows:
        assert [column for column in row if row[column] == "own"] == (
            [] if name in REPORTS else INTERNAL_COLUMN_NAMES
        )
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )
    if name in dict(STAGES[:-1]):
        assert result_df.dtypes == input_df.dtypes
