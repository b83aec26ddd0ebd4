"""Main content extraction for web pages, using a wrapper (page template) inferred per host.

Tasks first merge pages with the same shape. Each host's shapes are then aligned in two stages,
within groups and then across groups, so no task processes all of a large host. Shapes are aligned
in a fixed order, which makes the wrappers independent of how the pages are partitioned.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripsieve.llm.arrays import Batches
from tripsieve.llm.articles import find_article_blocks
from tripsieve.llm.documents import unique_column_name
from tripsieve.llm.markup import parse_html
from tripsieve.llm.wrappers import Node
from tripsieve.operators.joins import broadcast_if_small
from tripsieve.runtime import checkpoint

_PARTIAL_WRAPPER_ARROW_SCHEMA = pa.schema(
    {"host": pa.string(), "shape": pa.int64(), "wrapper": pa.string()}
)
_PARTIAL_WRAPPER_SCHEMA = "host string, shape long, wrapper string"
_GROUPS_PER_HOST = 64
# Wrappers up to this size are joined onto every page. Larger ones are co-partitioned with pages.
_MAX_INLINE_WRAPPER_BYTES = 64 * 1024


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the article extracted from each (``url``, ``html``) row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines in page order; ``<br>`` also ends a block. ``wrappers`` accepts
    precomputed output from ``infer_wrappers``; if omitted, wrappers are inferred from ``pages``.

    Null, empty and textless pages produce an empty string. Pages are parsed in full regardless of
    length, nesting depth or malformed HTML. A page whose URL is null or has no host is processed
    without a wrapper. Duplicate rows count as separate pages, and other columns are preserved. A
    wrapper covers all layouts of its host, regardless of their number or frequency.
    """
    host_col = unique_column_name(pages, "_host")
    wrapper_col = unique_column_name(pages, "_wrapper")
    host_wrappers = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper"
    )
    host_wrappers = checkpoint(host_wrappers.toDF(host_col, wrapper_col))
    keyed_pages = pages.withColumn(host_col, _host())
    is_large = F.octet_length(wrapper_col) > _MAX_INLINE_WRAPPER_BYTES
    small_wrappers = host_wrappers.filter(~is_large)
    large_wrappers = host_wrappers.filter(is_large)
    if large_wrappers.isEmpty():
        return _extract_per_page(keyed_pages, small_wrappers)
    large_hosts = broadcast_if_small(large_wrappers.select(host_col))
    inline_pages, shuffle_pages = (
        keyed_pages.join(large_hosts, host_col, how)
        for how in ("left_anti", "left_semi")
    )
    return _extract_per_page(inline_pages, small_wrappers).unionByName(
        _extract_per_group(shuffle_pages, large_wrappers)
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host``, serialised as the JSON of ``Node.to_lists``."""
    keyed_pages = pages.select(
        _host().alias("host"), _html_bytes().alias("html")
    ).dropna()
    partial_wrappers = keyed_pages.mapInArrow(_merge_shapes, _PARTIAL_WRAPPER_SCHEMA)
    for n_groups in (_GROUPS_PER_HOST, 1):
        salted = partial_wrappers.withColumn("group", F.col("shape") % n_groups)
        partitioned = salted.repartition("host", "group")
        ordered = partitioned.sortWithinPartitions("host", "group", "shape")
        partial_wrappers = ordered.mapInArrow(_align_groups, _PARTIAL_WRAPPER_SCHEMA)
    return partial_wrappers.select("host", "wrapper")


def _extract_per_page(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract articles by joining the host's wrapper onto every page."""
    host_col, wrapper_col = wrappers.columns
    joined = pages.join(broadcast_if_small(wrappers), host_col, "left")
    text = F.arrow_udf(_extract_batch, "string")(_html_bytes(), F.col(wrapper_col))
    return joined.withColumn("text", text).drop(host_col, wrapper_col)


def _extract_per_group(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract articles by salting each host's pages into groups, each preceded by its wrapper."""
    (host_col, wrapper_col), salt_col = wrappers.columns, unique_column_name(
        pages, "_group"
    )
    salted_pages = pages.withColumn(
        salt_col, F.pmod(F.xxhash64("url", _html_bytes()), F.lit(_GROUPS_PER_HOST))
    )
    replicated_wrappers = wrappers.withColumn(
        salt_col, F.explode(F.lit(list(range(_GROUPS_PER_HOST))))
    )
    partitioned = salted_pages.unionByName(
        replicated_wrappers, allowMissingColumns=True
    ).repartition(host_col, salt_col)
    ordered = partitioned.sortWithinPartitions(host_col, F.isnull(wrapper_col))
    # The UDF depends on preceding rows, so Spark must not push filters down or eliminate the sort.
    extract_udf = F.arrow_udf(_extract_sorted_batches, "string").asNondeterministic()
    extracted = ordered.withColumn(
        "text", extract_udf(_html_bytes(), F.col(wrapper_col))
    )
    return extracted.filter("text IS NOT NULL").drop(host_col, wrapper_col, salt_col)


def _host() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _html_bytes() -> Column:
    return F.col("html").cast("binary")


def _parse_content(content: pa.Scalar) -> tuple[Node, list[str]]:
    return parse_html((content.as_py() or b"").decode("utf-8-sig", errors="replace"))


def _deserialise_wrapper(stored: str) -> Node:
    return Node.from_lists(json.loads(stored))


def _serialise_wrappers(wrappers: Iterable[tuple[tuple[str, int], Node]]) -> Batches:
    for batch in batched(wrappers, 1000):
        rows = [
            (*key, json.dumps(node.to_lists(), separators=(",", ":")))
            for key, node in batch
        ]
        yield pa.record_batch(
            list(map(list, zip(*rows))), schema=_PARTIAL_WRAPPER_ARROW_SCHEMA
        )


def _merge_shapes(batches: Batches) -> Batches:
    for batch in batches:
        shapes: dict[tuple[str, int], Node] = {}
        for host, content in zip(batch["host"].to_pylist(), batch["html"]):
            page, _ = _parse_content(content)
            key = host, xxh3_64_intdigest(page.expression().encode()) >> 1
            shapes[key] = shapes[key].absorb(page) if key in shapes else page
        yield from _serialise_wrappers(shapes.items())


def _align_groups(batches: Batches) -> Batches:
    """Yield one merged wrapper per (host, group), with the group id in the ``shape`` column."""

    def merge_wrappers(rows: Iterable[dict]) -> Node:
        return reduce(
            Node.absorb, (_deserialise_wrapper(row["wrapper"]) for row in rows)
        )

    def align_shapes(rows: Iterable[dict]) -> Node:
        shapes = (
            merge_wrappers(shape_rows)
            for _, shape_rows in groupby(rows, itemgetter("shape"))
        )
        return reduce(Node.absorb, shapes)

    groups = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("host", "group"),
    )
    yield from _serialise_wrappers((key, align_shapes(rows)) for key, rows in groups)


def _extract_article(content: pa.Scalar, wrapper: Node | None) -> str:
    page, blocks = _parse_content(content)
    if wrapper:
        wrapper.describe(page)
    return "\n".join([blocks[index] for index in find_article_blocks(page)])


def _extract_batch(contents: pa.Array, wrappers: pa.Array) -> pa.Array:
    load_wrapper = lru_cache(maxsize=256)(_deserialise_wrapper)
    parsed_wrappers = (
        load_wrapper(wrapper.as_py()) if wrapper.is_valid else None
        for wrapper in wrappers
    )
    return pa.array(list(map(_extract_article, contents, parsed_wrappers)), pa.string())


def _extract_sorted_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Extract each page's article using the last preceding wrapper. Wrapper rows produce null."""
    load_wrapper = lru_cache(maxsize=1)(_deserialise_wrapper)
    current_wrapper = None
    for contents, wrappers in batches:
        texts = []
        for content, wrapper in zip(contents, wrappers):
            if wrapper.is_valid:
                current_wrapper = load_wrapper(wrapper.as_py())
            texts.append(
                None if wrapper.is_valid else _extract_article(content, current_wrapper)
            )
        yield pa.array(texts, pa.string())
