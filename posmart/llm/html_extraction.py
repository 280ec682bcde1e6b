"""Extract the main text of web pages by inferring per-host templates (ExAlg; Arasu and Garcia-Molina, 2003).

A token is a tag or text node together with its DOM path. Its occurrence vector holds its count in
each page of a host. Tokens emitted by the same template fragment share a vector, so grouping by
vector gives equivalence classes. Valid classes nest to form the template, and the content between
their tokens is data. Vectors are never materialised: each is fingerprinted by a sum over pages that
tasks partially aggregate, so even very large hosts are distributed across the cluster.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    flatten,
    lower,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from posmart.llm.markup import Page
from posmart.llm.rows import make_unique_column_name
from posmart.llm.templates import (
    ClassMembership,
    Template,
    find_boilerplate,
    get_main_text,
)
from posmart.llm.workers import Batches, chunked_udf, map_batches, to_str_list
from posmart.operators.joins import lookup
from posmart.session import ScratchSpace, configure_session, materialize

_TOKEN_STATS_SCHEMA = (
    "host long, token long, vector decimal(38), pages long, place long, prose long"
)
_ROOT_TOKEN = Page("").root.role


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.05
) -> DataFrame:
    """Return each ``host`` hash with its ``template``: frequent tokens and their equivalence class positions.

    A token is frequent if it appears on at least ``min_pages`` pages and at least ``min_share`` of the
    host's pages, so a template has at most 1 / ``min_share`` times the mean token count per page.
    """
    stats_df = map_batches(
        pages.select(_hash_host().alias("host"), "html"),
        _aggregate_token_stats,
        _TOKEN_STATS_SCHEMA,
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in ("vector", "pages", "place", "prose")
    ]
    with ScratchSpace(configure_session(pages.sparkSession), "templates") as scratch:
        tokens_df = stats_df.groupBy("host", "token").agg(*agg_exprs)
        tokens_df = scratch.store(tokens_df.filter(col("pages") >= min_pages), "tokens")
        hosts_df = tokens_df.filter(col("token") == _ROOT_TOKEN).select(
            "host", col("pages").alias("host_pages")
        )
        frequent_df = lookup(tokens_df, hosts_df, "host").filter(
            col("pages") >= min_share * col("host_pages")
        )
        # Tokens in a class appear on the same pages, so summing their first positions preserves their order.
        sorted_tokens = sort_array(collect_list(struct("place", "token", "prose")))
        classes_df = frequent_df.groupBy("host", "vector", "pages").agg(
            sorted_tokens.alias("tokens")
        )
        members_df = classes_df.select(
            "*",
            size("tokens").alias("size"),
            posexplode("tokens").alias("rank", "member"),
        )
        avg_prose_length = ceil(col("member.prose") / col("pages"))
        entry = array(
            "member.token",
            xxhash64("vector"),
            "rank",
            "size",
            "pages",
            avg_prose_length,
        )
        template = flatten(sort_array(collect_list(entry)))
        return materialize(
            members_df.groupBy("host").agg(template.alias("template")), "templates"
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add each page's main content as ``text``, inferring templates from ``pages`` if none are given.

    The main content is the template slot with the most prose, on the page and across the host, plus
    its headline and the other parts of its <article>, <main> or common container, in document order.
    Template text, link lists and boilerplate elements are excluded. HTML entities are decoded and
    whitespace is collapsed to single spaces; text is never truncated. Null or empty pages produce
    empty text. Pages with no host, or whose host has few pages, fall back to their own structure.
    Duplicate rows get the same text, and ties between slots go to the first.
    """
    host_col = make_unique_column_name(pages, "host")
    template_col = make_unique_column_name(pages, "template")
    templates = infer_templates(pages) if templates is None else templates
    joined_df = lookup(
        pages.withColumn(host_col, _hash_host()),
        templates.toDF(host_col, template_col),
        host_col,
    )
    extracted_df = joined_df.withColumn(
        host_col, chunked_udf(_extract, "string")("html", template_col)
    )
    return extracted_df.withColumn("text", col(host_col)).drop(host_col, template_col)


def _hash_host() -> Column:
    host = lower(regexp_extract("url", r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#]*)", 1))
    return when(host != "", xxhash64(host))


def _aggregate_token_stats(batches: Batches) -> Batches:
    """Yield per-batch sums of fingerprint, page count, first position and prose length by host and token."""
    for batch in batches:
        token_stats: dict[tuple[int, int], list[int]] = {}
        for host, html in zip(
            batch["host"].to_pylist(), to_str_list(batch["html"]), strict=True
        ):
            if host is None:
                continue
            page = Page(html)
            page_hash = xxh3_64_intdigest(html.encode())
            boilerplate = find_boilerplate(page)
            prose_lengths = Counter()
            token_positions = {}
            for position, (token, element, text) in enumerate(page.tokens):
                token_positions.setdefault(token, []).append(position)
                if (
                    token
                    and text
                    and not element.is_link
                    and element not in boilerplate
                ):
                    prose_lengths[element.role] += len(text)
            token_positions.pop(0, None)
            for token, positions in token_positions.items():
                stats = token_stats.setdefault((host, token), [0, 0, 0, 0])
                stats[0] += page_hash * len(positions)
                stats[1] += 1
                stats[2] += positions[0]
                stats[3] += prose_lengths.get(token, 0)
        if token_stats:
            columns = [
                *zip(*token_stats, strict=True),
                *zip(*token_stats.values(), strict=True),
            ]
            columns[2] = pa.array(columns[2], pa.decimal128(38))
            yield pa.record_batch(
                columns, ["host", "token", "vector", "pages", "place", "prose"]
            )


def _extract(sources: pa.Array, templates: pa.Array) -> pa.Array:
    packed = (
        template.values.to_numpy().tobytes() if template.is_valid else b""
        for template in templates
    )
    pairs = zip(to_str_list(sources), map(_unpack_template, packed), strict=True)
    return pa.array(
        [get_main_text(Page(html), template) for html, template in pairs], pa.string()
    )


@lru_cache(maxsize=256)
def _unpack_template(packed: bytes) -> Template:
    entries = np.frombuffer(packed, np.int64).reshape(
        -1, 1 + len(ClassMembership._fields)
    )
    return {token: ClassMembership(*fields) for token, *fields in entries.tolist()}
