"""Corpus-wide line deduplication: remove lines that match an earlier one exactly or within a few edits or one word.

Exact duplicates are found by digest. The distinct lines then go through a segment-partition edit-distance
join: they are added to candidate lists keyed by their segments and probes, and compared within each list.
A line is *settled* once it is known to match an earlier line, and *open* until then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from posmart.llm import tiles
from posmart.llm.bloom import build_membership_filter
from posmart.llm.rows import document_key, make_unique_column_name
from posmart.llm.segments import LineRule
from posmart.llm.workers import chunked_udf
from posmart.operators.joins import lookup
from posmart.session import ScratchSpace, configure_session, materialize

# When sizing blocks, a line gets one unit of weight per this many characters.
_CHARS_PER_WEIGHT = 2048
# Above this many blocks of open lines, splitting a candidate list is cheaper than comparing all pairs.
_HOT_BLOCKS = 32
_LINES_SCHEMA = "array<struct<line int, length int, digest binary, keys array<long>>>"


def dedup_lines(docs: DataFrame, rule: LineRule | None = None) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their zero-based line numbers as ``removed_lines``.

    A line is removed if it matches an earlier line of the corpus under ``rule``. Lines are ordered by
    ``doc_id`` (nulls last) and then by position, so the first occurrence is always kept. All other lines
    are unchanged, regardless of length. Null and empty texts are preserved. Rows with the same ID and
    text count as one document and get the same result; different texts with the same ID are ordered
    by hash.
    """
    removed_col = make_unique_column_name(docs, "removed")
    marked = _with_removed_lines(docs, rule or LineRule(), removed_col)
    return marked.withColumns(
        {"text": _drop_lines_from_text(removed_col), "removed_lines": col(removed_col)}
    ).drop(removed_col)


def strip_repeated_lines(docs: DataFrame, rule: LineRule | None = None) -> DataFrame:
    """Deduplicate like :func:`dedup_lines`, but omit ``removed_lines`` and drop documents that become blank."""
    removed_col = make_unique_column_name(docs, "removed")
    cleaned = _with_removed_lines(docs, rule or LineRule(), removed_col).withColumn(
        "text", _drop_lines_from_text(removed_col)
    )
    return cleaned.filter((size(removed_col) == 0) | col("text").rlike(r"(?U)\S")).drop(
        removed_col
    )


def _drop_lines_from_text(removed_col: str) -> Column:
    """Return ``text`` without the lines listed in ``removed_col``, in time linear in the number of lines."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed_col)
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    # Wrapping the split in a single-element array makes Spark evaluate it once rather than for every line.
    rewritten = transform(array(split("text", "\n")), join_remaining_lines)[0]
    return when(size(removed_col) > 0, rewritten).otherwise(col("text"))


def _with_removed_lines(docs: DataFrame, rule: LineRule, removed_col: str) -> DataFrame:
    """Add ``removed_col``, a sorted array of the line numbers to remove."""
    spark = configure_session(docs.sparkSession)
    join_key = make_unique_column_name(docs, "document")
    texts = docs.select(document_key().alias("document"), "text")
    with ScratchSpace(spark, "line-dedup") as scratch:
        exact_duplicates, entries = _index_lines(texts, rule, scratch)
        candidate_lists = tiles.build_candidate_lists(
            entries, rule.block_members, scratch
        )
        near_duplicates = _EditDistanceJoin(
            _fetch_lines(candidate_lists, texts, scratch), rule, scratch
        ).settle(candidate_lists)
        positions = exact_duplicates.union(near_duplicates).select("place.*")
        line_numbers = sort_array(collect_set("line")).alias(removed_col)
        removed_by_doc = materialize(
            positions.groupBy(col("document").alias(join_key)).agg(line_numbers),
            "repeated-lines",
        )
    marked = (
        docs.withColumn(join_key, document_key())
        .join(removed_by_doc, join_key, "left")
        .drop(join_key)
    )
    return marked.withColumn(removed_col, coalesce(removed_col, array()))


def _index_lines(
    texts: DataFrame, rule: LineRule, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the ``place`` of each exact duplicate, and index entries for first occurrences that share a key.

    ``place`` is a (document, line) struct. Its hash is the line's ``member`` ID in the candidate lists.
    """
    line_features = texts.select(
        "document", chunked_udf(rule.describe, _LINES_SCHEMA)("text").alias("lines")
    )
    exploded = line_features.select("document", inline("lines")).withColumn(
        "occurrence", monotonically_increasing_id()
    )
    with ScratchSpace(texts.sparkSession, "lines") as lines_scratch:
        lines = lines_scratch.store(exploded, "lines").withColumn(
            "place", struct("document", "line")
        )
        first_occurrence = F.min(struct("place", "occurrence")).alias("first")
        duplicate_groups = (
            lines.groupBy("digest")
            .agg(first_occurrence, count("*").alias("count"))
            .filter("count > 1")
        )
        later_occurrences = lookup(lines, duplicate_groups, "digest", "inner").filter(
            "occurrence != first.occurrence"
        )
        duplicates = scratch.store(
            later_occurrences.selectExpr(
                "occurrence", "place", "place != first.place is_copy"
            ),
            "repeats",
        )

        probes = lines.join(duplicates, "occurrence", "anti").select(
            xxhash64("place").alias("member"),
            ceil(col("length") / _CHARS_PER_WEIGHT).cast("int").alias("weight"),
            explode("keys").alias("probe"),
        )
        entries = probes.selectExpr(
            "shiftright(probe, 1) key", "member", "probe & 1 = 1 indexed", "weight"
        )
        return duplicates.filter("is_copy").select("place"), scratch.store(
            tiles.drop_singleton_keys(entries), "entries"
        )


def _fetch_lines(
    candidate_lists: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``place`` and ``text`` of each candidate ``member``.

    A Bloom filter keeps almost all other lines out of the shuffle.
    """
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line", "text")
    )
    keyed_lines = lines.selectExpr("struct(document, line) place", "text").withColumn(
        "member", xxhash64("place")
    )
    candidate_lines = keyed_lines.filter(
        build_membership_filter(candidate_lists, col("member"))
    ).join(candidate_lists, "member", "semi")
    return scratch.store(candidate_lines.distinct(), "texts")


class _EditDistanceJoin:
    """Compares candidate lines and tracks the positions of those that match an earlier line."""

    def __init__(self, lines: DataFrame, rule: LineRule, scratch: ScratchSpace):
        self._lines = lines
        self._rule = rule
        self._scratch = scratch
        self._places = lines.select("place").limit(0)

    def settle(self, candidate_lists: DataFrame) -> DataFrame:
        """Return the ``place`` of each member that matches an earlier line. The result may contain duplicates."""
        multi_block_lists, hot_keys = self._sweep(candidate_lists)
        if not hot_keys.isEmpty():
            split_lists, _ = self._sweep(
                self._narrow(multi_block_lists.join(hot_keys, "key", "semi"))
            )
            multi_block_lists = multi_block_lists.join(
                hot_keys, "key", "anti"
            ).unionByName(split_lists)
        if not multi_block_lists.isEmpty():
            settled_flags = self._settled().distinct().withColumn("settled", lit(True))
            flagged_lists = multi_block_lists.join(
                settled_flags, "member", "left"
            ).fillna(False, "settled")
            self._compare(
                tiles.build_remaining_tiles(flagged_lists, self._rule.block_members)
            )
        return self._places

    def _sweep(self, candidate_lists: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compare within blocks. Gives the lists of several blocks, and the keys of those that stay hot.

        The open lines of a hot list are dealt into new blocks for as long as that halves their number.
        """
        is_hot = col("blocks") > _HOT_BLOCKS
        has_halved = 2 * col("blocks") <= col("before")
        active_lists = candidate_lists
        hot_keys = candidate_lists.select("key").limit(0)
        self._compare(tiles.build_initial_tiles(candidate_lists))
        while not active_lists.filter(is_hot).isEmpty():
            open_lines = active_lists.filter(is_hot).join(
                self._settled(), "member", "anti"
            )
            reblocked = tiles.with_block_counts(
                open_lines.withColumnRenamed("blocks", "before"),
                self._rule.block_members,
            )
            reblocked = self._scratch.store(reblocked.filter(is_hot), "open")
            active_lists = reblocked.filter(has_halved).drop("before")
            hot_keys = hot_keys.union(reblocked.filter(~has_halved).select("key"))
            self._compare(tiles.build_initial_tiles(active_lists))
        return candidate_lists.filter("blocks > 1").drop("blocks"), hot_keys.distinct()

    def _narrow(self, hot_lists: DataFrame) -> DataFrame:
        """Split hot lists by their lines' rarest n-grams, since the lines may share only a common phrase."""
        rule, scratch = self._rule, self._scratch
        lines = hot_lists.join(self._lines, "member").withColumn(
            "grams", chunked_udf(rule.grams, "array<long>")("text")
        )
        ngrams = array_distinct(
            transform("grams", lambda ngram: xxhash64("key", ngram))
        ).alias("grams")
        max_missing = chunked_udf(rule.grams_at_risk, "long")("text").alias("lacking")
        line_ngrams = lines.select(
            "place",
            "weight",
            ngrams,
            max_missing,
            monotonically_increasing_id().alias("member"),
        )
        prefixes = tiles.with_prefix_filter_values(
            scratch.store(line_ngrams, "grams"), "grams", col("lacking"), scratch
        )
        entries = prefixes.selectExpr(
            "explode(listed) key", "xxhash64(place) member", "true indexed", "weight"
        )
        return tiles.build_candidate_lists(
            scratch.store(entries, "entries"), rule.block_members, scratch
        )

    def _compare(self, tile_entries: DataFrame) -> None:
        tile_lines = tile_entries.join(self._lines, "member").selectExpr(
            "key", "tile", "side", "place member", "text"
        )
        duplicates = tiles.for_each_tile(
            tile_lines, self._rule.find_repeats, self._places.schema
        )
        self._places = self._places.union(self._scratch.store(duplicates, "settled"))

    def _settled(self) -> DataFrame:
        return self._places.select(xxhash64("place").alias("member"))
