"""Find record boundaries in WARC files by following the chain of Content-Length headers.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore divides its split into *fragments* at every line that starts with the magic string,
and computes the next record's offset from each fragment's declared length. The real records start
at exactly the fragments reachable from the start of the file, which pointer jumping finds in a
logarithmic number of passes. All reads use Spark's text reader, which preserves the raw bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from posmart.session import ScratchSpace, configure_session, materialize
from posmart.sources.files import literal_path

MAGIC = "WARC/1."

_SEPARATOR = f"\n{MAGIC}"
# Two CRLFs follow the header, and two more follow the block.
_FRAMING_BYTES = 8


class DamagedArchiveError(ValueError):
    """Raised when the record chain breaks before the end of a file."""


def extract_header(fragment: Column) -> Column:
    """Return the text before the first blank line, whose line feed may have been consumed by the separator."""
    return substring_index(fragment, "\r\n\r", 1)


def extract_header_field(header: Column, name: str) -> Column:
    return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def extract_content_length(header: Column) -> Column:
    return extract_header_field(header, "Content-Length").try_cast("int")


def read_record_bytes(
    spark: SparkSession, location: str, skip_damage: bool
) -> DataFrame:
    """Return each record's ``file`` and raw ``value`` (header and block, possibly without the magic string).

    Nearly all fragments are complete records and pass straight from the scan to the result. Irregular
    fragments are matched by content hash, so the second scan need not use the same splits as the first.
    """
    scan = configure_session(spark).read.text(
        literal_path(location), lineSep=_SEPARATOR
    )
    fragments = scan.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        xxhash64("value").alias("content"),
        "value",
    )
    with ScratchSpace(spark, "warc-chain") as scratch:
        candidates = scratch.store(
            _link_fragments(scratch.store(_with_fragment_lengths(fragments), "pieces")),
            "candidates",
        )
        irregular = materialize(
            _find_irregular_fragments(
                candidates, _find_reachable_runs(candidates, scratch)
            ),
            "warc-pieces",
        )
    if not skip_damage and (
        first_orphan := irregular.filter("record IS NULL")
        .orderBy("file", "offset")
        .first()
    ):
        raise DamagedArchiveError(
            f"The records of {first_orphan.file} break off near byte {first_orphan.offset}."
        )

    join_keys = ["file", "content"]
    contents = fragments.join(irregular, join_keys, "semi").dropDuplicates(join_keys)
    sorted_values = sort_array(collect_list(struct("offset", "value")))["value"]
    reassembled = (
        irregular.filter("record IS NOT NULL")
        .join(contents, join_keys)
        .groupBy("file", "record")
        .agg(array_join(sorted_values, _SEPARATOR).alias("value"))
    )
    return (
        fragments.join(irregular, join_keys, "anti")
        .select("file", "value")
        .union(reassembled.drop("record"))
    )


def _with_fragment_lengths(fragments: DataFrame) -> DataFrame:
    """Compute the byte distance to the next fragment (``step``) and, given a valid header, the next record (``leap``)."""
    header = col("header")
    content_length = col("stated")
    record_length = (
        octet_length(header).cast("long") + content_length + _FRAMING_BYTES + len(MAGIC)
    )
    return (
        fragments.withColumns(
            {
                "number": monotonically_increasing_id(),
                "header": extract_header(col("value")),
            }
        )
        .withColumn("stated", extract_content_length(header))
        .select(
            "file",
            "split",
            "number",
            "content",
            header.startswith(MAGIC).alias("has_magic"),
            (octet_length("value").cast("long") + len(_SEPARATOR)).alias("step"),
            when(
                header.rlike(r"^(WARC/1\.)?\d+\r\n") & (content_length >= 0),
                record_length,
            ).alias("leap"),
        )
    )


def _link_fragments(fragments: DataFrame) -> DataFrame:
    """Compute each fragment's ``offset`` and ``successor`` (both just past a magic string) and its file's ``end``.

    Within a split, consecutive fragments that each point to the next form a ``run``, identified by its first
    offset. A chain that enters a run follows it to its last fragment, so only runs need to be traversed.
    """
    file_window = Window.partitionBy("file")
    split_window = Window.partitionBy("file", "split").orderBy("number")
    fragment_length = col("step")
    record_length = col("leap")
    split_sizes = fragments.groupBy("file", "split").agg(
        F.sum(fragment_length).alias("step")
    )
    split_offsets = split_sizes.select(
        "file",
        "split",
        (
            F.sum(fragment_length).over(file_window.orderBy("split")) - fragment_length
        ).alias("base"),
        # The last fragment keeps its trailing line feed, which otherwise counts as part of the separator.
        (F.sum(fragment_length).over(file_window) - 1).alias("end"),
    )
    offset = col("offset")
    return (
        fragments.join(split_offsets, ["file", "split"])
        .withColumn(
            "offset",
            col("base") + F.sum(fragment_length).over(split_window) - fragment_length,
        )
        .withColumn("leap", when(col("has_magic") == (offset == 0), record_length))
        .withColumn(
            "whole",
            record_length.eqNullSafe(fragment_length)
            | (offset + record_length).eqNullSafe(col("end"))
            & (record_length < fragment_length),
        )
        .withColumn(
            "run", when(~lag("whole", default=False).over(split_window), offset)
        )
        .withColumn("run", F.max("run").over(split_window))
        .select(
            "file",
            "content",
            "offset",
            (offset + record_length).alias("successor"),
            "end",
            "whole",
            "run",
        )
    )


def _find_reachable_runs(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the runs reachable from the start of each file, with their ``entry`` offset and any ``dead_end``."""
    last_fragment = F.max(struct("offset", "successor", "end")).alias("last")
    run_exits = (
        candidates.groupBy("file", "run")
        .agg(last_fragment)
        .select("file", "run", "last.*")
    )
    targets = candidates.select(
        "file", col("offset").alias("successor"), col("run").alias("target")
    )
    has_valid_successor = col("target").isNotNull() | col("successor").eqNullSafe(
        col("end")
    )
    initial_pointers = run_exits.join(targets, ["file", "successor"], "left").select(
        "file",
        "run",
        when(col("run") == 0, col("run")).alias("entry"),
        when(~has_valid_successor, col("offset")).alias("dead_end"),
        "target",
        "successor",
    )
    runs = scratch.store(initial_pointers, "runs")
    # Pointer jumping: each pass marks the targets of reachable runs, then doubles every jump distance.
    while not runs.filter("run = 0 AND target IS NOT NULL").isEmpty():
        active_runs = runs.filter("target IS NOT NULL")
        reached_runs = active_runs.filter("entry IS NOT NULL").selectExpr(
            "file", "target run", "successor landing"
        )
        next_hops = active_runs.selectExpr(
            "file", "run target", "target next_target", "successor next_successor"
        )
        joined_runs = runs.join(reached_runs, ["file", "run"], "left").join(
            next_hops, ["file", "target"], "left"
        )
        state_exprs = "file", "run", "coalesce(entry, landing) entry", "dead_end"
        runs = scratch.store(
            joined_runs.selectExpr(
                *state_exprs, "next_target target", "next_successor successor"
            ),
            "runs",
        )
    return runs.filter("entry IS NOT NULL").select("file", "run", "entry", "dead_end")


def _find_irregular_fragments(
    candidates: DataFrame, reachable_runs: DataFrame
) -> DataFrame:
    """Return the fragments that are not exactly one record, plus any in the same file that share their content hash.

    ``record`` is the offset of the record containing the fragment, or null after a break in the chain.
    """
    offset = col("offset")
    is_record_start = coalesce(offset >= col("entry"), lit(False)) & ~offset.eqNullSafe(
        col("dead_end")
    )
    fragments = candidates.join(reachable_runs, ["file", "run"], "left")
    irregular = fragments.filter(~(is_record_start & col("whole")))
    running_window = Window.partitionBy("file").orderBy(offset)
    parent_record = F.max(when(is_record_start, struct("offset", "successor"))).over(
        running_window
    )
    assigned_fragments = irregular.withColumn("host", parent_record).withColumn(
        "record", when(offset < col("host.successor"), col("host.offset"))
    )
    duplicates = fragments.filter(is_record_start & col("whole")).join(
        irregular, ["file", "content"], "semi"
    )
    columns = "file", "content", "offset", "record"
    return assigned_fragments.select(*columns).union(
        duplicates.withColumn("record", offset).select(*columns)
    )
