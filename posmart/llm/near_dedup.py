"""Near-duplicate document detection with bottom-k MinHash, verifying every match on the full shingle sets.

1. Sketch each document as the k smallest hashes of its shingles. Collapse documents with identical
   shingle sets.
2. Index each sketch under its rarest values, using enough of them that any pair whose estimate could
   pass shares a candidate list (prefix filtering). Boilerplate is thus rarely indexed, and no list is capped.
3. Within each list, filter pairs by sketch overlap and then by the union-sketch estimate.
4. Verify the remaining pairs by exact Jaccard similarity and group them into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from posmart.llm import sketches, tiles
from posmart.llm.bloom import build_membership_filter
from posmart.llm.components import connected_components, relabel
from posmart.llm.rows import (
    document_key,
    deduplicate_by_key,
    make_unique_column_name,
    with_struct_fields,
)
from posmart.llm.workers import (
    sizes_to_offsets,
    chunked_udf,
    split_into_chunks,
    concat_ranges,
    get_value_sizes,
    struct_array,
)
from posmart.operators.joins import lookup
from posmart.session import ScratchSpace, configure_session, materialize

# When sizing blocks, a document gets one unit of weight per this many shingles.
_SHINGLES_PER_WEIGHT = 1024
_PAIRS_PER_STEP = 8192


@dataclass(frozen=True)
class NearDuplicateRule:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``similarity``.

    The sketch filter misses a pair at exactly that threshold with probability at most ``miss_chance``,
    and more similar pairs less often. There are no false positives. ``block_members`` does not affect
    the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-9
    block_members: int = tiles.BLOCK_MEMBERS

    @cached_property
    def least_shared(self) -> int:
        """The minimum number of shared values, out of ``sketch_size``, needed to pass the sketch filter."""
        return sketches.min_sketch_overlap(
            self.similarity, self.sketch_size, self.miss_chance
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator()

    def reached_by(self, overlaps: np.ndarray, union_sizes: np.ndarray) -> np.ndarray:
        return overlaps * self._ratio.denominator >= union_sizes * self._ratio.numerator

    def describe(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = sketches.build_shingle_sets(texts, self.shingle_words)
        hashes = shingle_sets.values.to_numpy()
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(shingle_sets.offsets.to_pylist())
        ]
        bottom_k = pc.list_slice(shingle_sets, 0, self.sketch_size)
        return struct_array(
            n_shingles=get_value_sizes(shingle_sets), digest=digests, sketch=bottom_k
        )

    def propose(self, tile: pa.RecordBatch) -> Iterator[tuple]:
        """Yield each member of a candidate pair, with a bitmap marking its partners among the later yielded members."""
        key = tile["key"][0].as_py()
        tile_id = tile["tile"][0].as_py()
        sizes = tile["n_shingles"].to_numpy()
        groups = tile["group"].to_numpy()
        pair_mask = np.triu(tiles.build_comparison_mask(tile)) & (
            groups[:, None] != groups
        )
        pair_mask &= self.reached_by(sizes[:, None], sizes) & self.reached_by(
            sizes, sizes[:, None]
        )
        min_overlap = (
            np.minimum(sizes, self.sketch_size) * self.least_shared // self.sketch_size
        )
        pair_mask &= sketches.count_pairwise_overlaps(tile["sketch"]) >= min_overlap

        sketch_matrix = sketches.to_padded_matrix(tile["sketch"], self.sketch_size)
        pair_indices = np.flatnonzero(pair_mask)
        for start in range(0, len(pair_indices), _PAIRS_PER_STEP):
            left, right = np.divmod(
                pair_indices[start : start + _PAIRS_PER_STEP], len(tile)
            )
            overlaps, union_sizes = sketches.union_sketch_counts(
                sketch_matrix[left], sketch_matrix[right]
            )
            pair_mask[left, right] = (
                overlaps * self.sketch_size >= union_sizes * self.least_shared
            )
        paired_rows = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
        bitmaps = np.packbits(pair_mask[np.ix_(paired_rows, paired_rows)], axis=1)
        for member, group, bitmap in zip(
            tile["member"].to_numpy()[paired_rows],
            groups[paired_rows],
            bitmaps,
            strict=True,
        ):
            yield key, tile_id, member, group, bitmap.tobytes()

    def confirm(self, tile: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the candidate pairs that pass the exact Jaccard check, skipping pairs that are already connected."""
        texts = tile["text"]
        members = tile["member"].to_pylist()
        groups = tile["group"].to_numpy().copy()
        shingle_sets = pa.concat_arrays(
            [
                sketches.build_shingle_sets(texts[chunk], self.shingle_words)
                for chunk in split_into_chunks(get_value_sizes(texts))
            ]
        )
        offsets = shingle_sets.offsets.to_numpy()
        sizes = get_value_sizes(shingle_sets)
        shingle_ids = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
        last_seen_row = np.full(len(shingle_ids), -1, np.int32)
        for row, bitmap in enumerate(tile["partners"].to_pylist()):
            partners = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
            partners = partners[groups[partners] != groups[row]]
            last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
            for batch in (
                partners[chunk] for chunk in split_into_chunks(sizes[partners])
            ):
                is_shared = (
                    last_seen_row[
                        shingle_ids[concat_ranges(offsets[batch], sizes[batch])]
                    ]
                    == row
                )
                overlaps = np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[batch])[:-1], dtype=np.int64
                )
                for partner in batch[
                    self.reached_by(overlaps, sizes[row] + sizes[batch] - overlaps)
                ]:
                    if groups[partner] != groups[row]:
                        groups[groups == groups[partner]] = groups[row]
                        yield members[row], members[partner]


def find_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each component is identified by its smallest document ID (nulls last), and that document is kept.
    Texts are compared in full, regardless of length. Null texts and texts without words never match.
    Rows that share an ID are each evaluated on their own text, so duplicate rows get the same result.
    Other columns are ignored.
    """
    return _with_canonical_keys(docs, rule or NearDuplicateRule()).select(
        col("document.id").alias("doc_id"),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        (col("document") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule | None = None
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`find_near_duplicates`.

    Identical rows are deduplicated too. Rows that the Bloom filter rules out as duplicates go straight
    from the scan to the result without a shuffle.
    """
    key_col = make_unique_column_name(docs, "document")
    document = col("document")
    by_document = _with_canonical_keys(docs, rule or NearDuplicateRule()).groupBy(
        document.alias(key_col)
    )
    kept_counts = by_document.agg(
        count_if(document == col("keeper")).alias("kept_rows")
    )
    duplicate_keys = materialize(kept_counts.filter("kept_rows != 1"), "duplicates")
    keyed_docs = docs.withColumn(key_col, document_key())
    maybe_duplicate = build_membership_filter(duplicate_keys, xxhash64(key_col))
    retained_docs = keyed_docs.filter(maybe_duplicate).join(
        duplicate_keys.filter("kept_rows = 0"), key_col, "anti"
    )
    return (
        keyed_docs.filter(~maybe_duplicate)
        .drop(key_col)
        .union(deduplicate_by_key(retained_docs, key_col).drop(key_col))
    )


def _with_canonical_keys(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and its component's canonical key, ``keeper``."""
    texts = docs.select(document_key().alias("document"), "text")
    sketch_udf = chunked_udf(
        rule.describe, "n_shingles long, digest binary, sketch array<long>"
    )
    with ScratchSpace(
        configure_session(docs.sparkSession), "near-duplicates"
    ) as scratch:
        doc_sketches = scratch.store(
            with_struct_fields(texts, sketch_udf("text")).drop("text"), "sketches"
        )
        first_doc = F.min(struct("document", "n_shingles", "sketch")).alias("first")
        distinct_docs = (
            doc_sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc)
            .select("digest", "first.*")
        )
        representatives = scratch.store(
            distinct_docs.withColumn("member", monotonically_increasing_id()), "sets"
        )

        groups = _find_duplicate_groups(representatives, texts, rule, scratch)
        grouped = relabel(
            representatives.selectExpr("digest", "document", "member group"),
            "group",
            groups,
        )
        canonical_keys = lookup(
            grouped,
            grouped.groupBy("group").agg(F.min("document").alias("keeper")),
            "group",
        )
        resolved_docs = lookup(
            doc_sketches, canonical_keys.select("digest", "keeper"), "digest"
        )
        return materialize(
            resolved_docs.selectExpr(
                "document", "n_shingles", "coalesce(keeper, document) keeper"
            ),
            "keepers",
        )


def _find_duplicate_groups(
    representatives: DataFrame,
    texts: DataFrame,
    rule: NearDuplicateRule,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each ``member`` that has a near duplicate, with its connected component as ``group``."""
    max_missing = size("sketch") - ceil(
        size("sketch") * rule.least_shared / rule.sketch_size
    )
    members = scratch.store(
        tiles.with_prefix_filter_values(
            representatives.drop("digest"), "sketch", max_missing, scratch
        ),
        "members",
    )
    weight = ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight")
    entries = members.select(
        "member", explode("listed").alias("key"), lit(True).alias("indexed"), weight
    )
    candidate_lists = tiles.build_candidate_lists(entries, rule.block_members, scratch)
    multi_block_lists = candidate_lists.filter("blocks > 1")

    def generate_candidates(
        tile_entries: DataFrame, grouped_members: DataFrame
    ) -> DataFrame:
        tile_sketches = tile_entries.join(
            grouped_members.drop("document", "listed"), "member"
        )
        schema = StructType.fromDDL(
            "key long, tile long, member long, group long, partners binary"
        )
        return tiles.for_each_tile(tile_sketches, rule.propose, schema)

    members = members.withColumn("group", col("member"))
    initial_candidates = scratch.store(
        generate_candidates(tiles.build_initial_tiles(candidate_lists), members),
        "proposals",
    )
    member_ids = initial_candidates.select("member").union(
        multi_block_lists.select("member")
    )
    member_texts = scratch.store(_fetch_texts(members, member_ids, texts), "texts")

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        schema = StructType.fromDDL("a long, b long")
        return scratch.store(
            tiles.for_each_tile(
                candidates.join(member_texts, "member"), rule.confirm, schema
            ),
            "links",
        )

    edges = verify_candidates(initial_candidates)
    groups = connected_components(edges, scratch)
    if multi_block_lists.isEmpty():
        return groups
    flagged_lists = scratch.store(
        _settle_largest_groups(multi_block_lists, groups), "long-lists"
    )
    remaining_edges = verify_candidates(
        generate_candidates(
            tiles.build_remaining_tiles(flagged_lists, rule.block_members),
            relabel(members, "group", groups),
        )
    )
    return connected_components(edges.union(remaining_edges), scratch)


def _fetch_texts(
    members: DataFrame, member_ids: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the ``text`` of each ``member`` in ``member_ids``.

    A Bloom filter keeps almost all documents that are on no candidate list out of the shuffle.
    """
    prefiltered_texts = texts.filter(
        build_membership_filter(members, xxhash64("document"))
    )
    member_texts = prefiltered_texts.join(
        members.join(member_ids, "member", "semi"), "document"
    )
    return member_texts.select("member", "text").dropDuplicates(["member"])


def _settle_largest_groups(candidate_lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Flag the members of each list's largest group as ``settled``, as they need not be compared with each other."""
    grouped = relabel(
        candidate_lists.withColumn("group", col("member")), "group", groups
    )
    group_sizes = grouped.groupBy("key", "group").count()
    largest_groups = group_sizes.groupBy("key").agg(
        F.max(struct("count", "group"))["group"].alias("largest")
    )
    return lookup(grouped, largest_groups, "key").selectExpr(
        "key", "member", "weight", "group = largest settled"
    )
