"""Extracts the article from each web page using a wrapper inferred from all pages of its host.

See ``wrappers`` for the definition of a wrapper and ``articles`` for how it is applied to a page.

A wrapper is learned and stored in parts, one per named element. Each task aligns the pages in its
input partition, and each part is then merged independently in a two-stage aggregation, so no
single task has to merge all of a host's pages or a whole large wrapper. The pages themselves are
shuffled only if the wrappers are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    length,
    spark_partition_id,
    struct,
    xxhash64,
)

from placematch.llm.articles import extract_article_with_parts
from placematch.llm.frames import with_block_columns, isolate_columns
from placematch.llm.urls import extract_host
from placematch.llm.words import to_utf8_bytes
from placematch.llm.wrappers import (
    Node,
    split_into_parts,
    decode,
    encode,
    generalise,
    page_expression,
    expression_size,
)
from placematch.operators.skew import broadcast_if_small, lookup_join
from placematch.session import materialize

BROADCAST_BYTES = 32 << 20
# Wrappers up to this size are joined to each page whole. For larger ones, a page receives only the
# parts it contains. The extracted text is the same either way.
MAX_WHOLE_WRAPPER_BYTES = 32 << 10

_NODES_PER_TASK = 200_000
_MERGE_SALT_BUCKETS = 64
_WRAPPER_SCHEMA = "host string, part bigint, wrapper binary"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` for each ``host`` and ``part`` by aligning the ``html`` of all pages."""
    host_pages = pages.select(
        extract_host("url").alias("host"), expr("binary(string(html))")
    )
    wrappers = host_pages.filter("host != ''").mapInArrow(_merge_pages, _WRAPPER_SCHEMA)
    # Salt by partition id so that a retried task shuffles identically, regardless of row order.
    wrappers = wrappers.withColumn("lane", spark_partition_id() % _MERGE_SALT_BUCKETS)
    for keys in (["host", "part", "lane"], ["host", "part"]):
        partitioned_df = wrappers.repartition(*keys).sortWithinPartitions(
            "host", "part"
        )
        wrappers = partitioned_df.mapInArrow(
            _merge_serialized_wrappers, _WRAPPER_SCHEMA
        )
    return wrappers


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Replace each page's ``html`` with the ``text`` of its article.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined with newlines. The text is empty for null html or a page with no article.

    ``wrappers`` are inferred from the pages unless precomputed ones are provided. A page with a
    null ``url``, or whose host has no wrapper, is extracted without one. Duplicate rows are
    preserved, and ties between regions of a page go to the first. The extracted text does not
    depend on row order or partitioning.
    """
    df, restore = isolate_columns(pages, url="string", html="string")
    wrappers = materialize(infer_wrappers(df)) if wrappers is None else wrappers
    df = df.withColumn("host", extract_host("url")).withColumnRenamed("html", "text")

    def extract(block: pa.RecordBatch) -> dict:
        decode_cached = lru_cache(maxsize=4096)(decode)
        texts = []
        for html, stored_parts in zip(to_utf8_bytes(block["text"]), block["parts"]):
            parts = _index_by_address(stored_parts)
            texts.append(
                extract_article_with_parts(
                    _decode_html(html),
                    lambda addr: parts.get(addr) and decode_cached(parts[addr]),
                )
            )
        return {"text": pa.array(texts, pa.string())}

    df = _with_wrapper_parts(df, wrappers)
    return restore(
        with_block_columns(df, extract, "text string", drop=["host", "parts"])
    )


def _decode_html(html: bytes | None) -> str:
    return (html or b"").decode("utf-8-sig", errors="replace")


def _split_page_into_parts(html: bytes | None) -> dict[int, Node]:
    return split_into_parts(page_expression(_decode_html(html)))


def _merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge_parts(
        ((host, address), part)
        for batch in batches
        for host, html in zip(batch[0].to_pylist(), batch[1])
        for address, part in _split_page_into_parts(html.as_py()).items()
    )


def _merge_serialized_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return _merge_parts(
        ((row["host"], row["part"]), decode(row["wrapper"])) for row in rows
    )


def _merge_parts(
    parts: Iterable[tuple[tuple[str, int], Node]],
) -> Iterator[pa.RecordBatch]:
    """Merge parts by host and address, emitting exactly one row per key if its parts are adjacent."""
    wrappers = {}
    buffered_nodes = 0
    previous_key = None
    for key, part in parts:
        if buffered_nodes > _NODES_PER_TASK and key != previous_key:
            yield _to_record_batch(wrappers)
            wrappers, buffered_nodes = {}, 0
        if key in wrappers:
            added_nodes = generalise(wrappers[key], part)
        else:
            wrappers[key], added_nodes = part, expression_size(part)
        buffered_nodes = buffered_nodes + added_nodes
        previous_key = key
    if wrappers:
        yield _to_record_batch(wrappers)


def _to_record_batch(wrappers: dict[tuple[str, int], Node]) -> pa.RecordBatch:
    hosts, addresses = zip(*wrappers)
    serialized = list(map(encode, wrappers.values()))
    return pa.record_batch({"host": hosts, "part": addresses, "wrapper": serialized})


def _with_wrapper_parts(df: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add a ``parts`` column with at least the host's wrapper parts that occur in each page."""
    wrapper_sizes = wrappers.groupBy("host").agg(F.sum(length("wrapper")).alias("size"))
    large_hosts = wrapper_sizes.filter(col("size") > MAX_WHOLE_WRAPPER_BYTES).select(
        "host"
    )
    if large_hosts.isEmpty():
        return _join_parts(df, wrappers, ["host"])

    def list_part_addresses(block: pa.RecordBatch) -> dict:
        addresses = [
            sorted(_split_page_into_parts(html))
            for html in to_utf8_bytes(block["text"])
        ]
        return {"addresses": pa.array(addresses, pa.list_(pa.int64()))}

    large_hosts = broadcast_if_small(materialize(large_hosts))
    large_host_df = with_block_columns(
        df.join(large_hosts, "host", "semi"),
        list_part_addresses,
        "addresses array<bigint>",
    )
    large_host_df = large_host_df.withColumn("layout", xxhash64("addresses"))
    layouts = large_host_df.select("host", "layout", "addresses").distinct()
    layout_parts = materialize(
        layouts.select("host", "layout", explode("addresses").alias("part"))
    )
    layout_parts = lookup_join(layout_parts, wrappers, ["host", "part"], "inner")
    joined_by_layout = _join_parts(
        large_host_df.drop("addresses"), layout_parts, ["host", "layout"]
    ).drop("layout")
    df, wrappers = (frame.join(large_hosts, "host", "anti") for frame in (df, wrappers))
    return _join_parts(df, wrappers, ["host"]).unionByName(joined_by_layout)


def _join_parts(df: DataFrame, wrappers: DataFrame, on: list[str]) -> DataFrame:
    total_bytes = wrappers.selectExpr(
        "nvl(sum(octet_length(host) + length(wrapper)), 0)"
    ).first()[0]
    parts = wrappers.groupBy(*on).agg(
        collect_list(struct("part", "wrapper")).alias("parts")
    )
    if total_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(parts), on, "left")
    return lookup_join(df, parts, on)


def _index_by_address(stored: pa.ListScalar) -> dict[int, bytes]:
    columns = stored.values.flatten() if stored.is_valid else ()
    return dict(zip(*(column.to_pylist() for column in columns)))
