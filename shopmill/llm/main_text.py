"""Extract the main text of web pages by pruning each site's style tree.

The method follows Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining"
(2003). The pages of a host are merged into one tree. Template nodes that repeat across pages get
low importance; nodes that vary in content or presentation get high importance. Both kinds of
variation are measured by entropy.

The tree is a table with one row per node, built by aggregation, so a host may have any number of
pages. Entropy cannot distinguish an article from comments or rotating ads, and gives no signal for
a host with one page, so it is weighted by semantic hints in the markup.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    log,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    udf,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from shopmill.llm.markup import Page
from shopmill.llm.steps import limit_arrow_batch_size, checkpoint, checkpoint_with_count
from shopmill.operators.ranking import get_latest_records
from shopmill.operators.skew import enrich, find_hot_keys, salted_join
from shopmill.sources.scratch import discard

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
# Decay applied to the weight of a node's descendants for each additional style of the node.
ATTENUATION = 0.9
# Pseudocount added to the page count when normalizing entropy, to discount small samples.
UNSEEN_PAGES = 2
# Weights for declared boilerplate, content outside a declared article, and everything else.
FURNITURE_WEIGHT = 0.0
BESIDE_ARTICLE_WEIGHT = 0.25
FULL_WEIGHT = 1.0

OUTLINE_SCHEMA = """
    page long,
    layout long,
    nodes array<struct<node: long, parent: int, weight: double, is_article: boolean>>,
    styles array<struct<node: long, style: long>>,
    contents array<struct<node: long, digest: long, n_chars: int, n_link_chars: int>>
"""
BLOCKS_SCHEMA = "layout long, blocks array<struct<place: int, text: string>>"


class Node(NamedTuple):
    """A container's style tree node ID, its parent's index in the page, and its weight."""

    node: int
    parent: int
    weight: float
    is_article: bool


def extract_main_text(
    pages: DataFrame, *, threshold: float = 0.35, use_declarations: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each row of ``page_id``, ``url`` and ``html``.

    Subtrees with importance below the threshold are pruned, but a page's declared article and its
    most important text are always kept. Character references are decoded, whitespace within a block
    is collapsed, and blocks are joined by a blank line. If ``use_declarations`` is false, only
    entropy is used.

    Null or empty HTML yields empty text. Pages without a host are treated as one site. Pages that
    differ only in boilerplate are deduplicated when building the tree. Every input row produces an
    output row; other columns are ignored.
    """
    limit_arrow_batch_size(pages.sparkSession)
    host = coalesce(regexp_extract(lower("url"), HOST_PATTERN, 1), lit(""))
    html = make_valid_utf8(coalesce("html", lit("")))
    html_pages = pages.select("page_id", "url", host.alias("host"), html.alias("html"))

    outlines = _read(
        html_pages.select("host", "html"), OUTLINE_SCHEMA, use_declarations
    )
    outlines, n_outlines = checkpoint_with_count(
        get_latest_records(outlines, ["page"], ["contents"])
    )
    layouts = outlines.groupBy("layout").agg(any_value("nodes").alias("nodes"))
    nodes = layouts.select("layout", posexplode("nodes").alias("place", "own"))
    nodes = checkpoint(nodes.select("layout", "place", "own.*"))

    @udf("array<boolean>", useArrow=True)
    def prune(layout_nodes):
        return _compute_keep_mask(layout_nodes, threshold)

    node_struct = struct(
        "place",
        "parent",
        "weight",
        "is_article",
        "n_styles",
        "presentation",
        "content",
        "n_chars",
    )
    keep_masks = checkpoint(
        salted_join(nodes, build_style_tree(outlines), ["node"])
        .groupBy("layout")
        .agg(prune(sort_array(collect_list(node_struct))).alias("is_kept"))
    )
    hot_layouts = find_hot_keys(outlines, ["layout"], n_outlines)
    discard(outlines)
    discard(nodes)

    main_blocks = F.filter("blocks", lambda block: get("is_kept", block.place))
    blocks = _read(html_pages, BLOCKS_SCHEMA, use_declarations)
    return enrich(blocks, keep_masks, ["layout"], hot=hot_layouts).select(
        "page_id", "url", array_join(main_blocks.text, "\n\n").alias("text")
    )


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute ``presentation`` and ``content`` importance scores for each ``node``.

    Presentation importance is the entropy of the node's styles. Content importance is its fraction
    of non-link text, minus the entropy of each block's distribution across pages.
    """
    n, log_n = col("count"), log("count")
    styles = outlines.select(inline("styles")).groupBy("node", "style").count()
    presentation = styles.groupBy("node").agg(
        F.sum(n).alias("n_pages"),
        count("*").alias("n_styles"),
        (log(F.sum(n)) - F.sum(n * log_n) / F.sum(n)).alias("style_entropy"),
    )
    blocks = outlines.select(inline("contents"))
    plain_chars = n * (col("n_chars") - col("n_link_chars"))
    content = blocks.groupBy(blocks.columns).count().groupBy("node")
    content = content.agg(
        F.sum(n * col("n_chars")).alias("all_chars"),
        F.sum(plain_chars).alias("plain_chars"),
        F.sum(plain_chars * log_n).alias("spread"),
    )
    max_entropy = log(col("n_pages") + UNSEEN_PAGES)
    unique_chars = col("plain_chars") - col("spread") / max_entropy
    metrics = {
        "presentation": col("style_entropy") / max_entropy,
        "content": unique_chars / col("all_chars"),
        "n_chars": col("all_chars") / col("n_pages"),
    }
    rounded = [
        coalesce(F.round(value, 9), lit(0.0)).alias(k) for k, value in metrics.items()
    ]
    return presentation.join(content, "node", "left").select(
        "node", "n_styles", *rounded
    )


def _compute_keep_mask(nodes: list[Row], threshold: float) -> list[bool]:
    """Return, for each node of a layout, whether to keep the text directly inside it."""
    scores = [node.weight * node.content for node in nodes]
    n_chars = [node.n_chars * (node.weight > 0) for node in nodes]
    weighted_chars = [score * n for score, n in zip(scores, n_chars)]
    main_idx = max(
        range(len(nodes)),
        key=lambda i: (weighted_chars[i] > 0, nodes[i].weight, weighted_chars[i]),
    )
    is_protected = [node.is_article for node in nodes]
    is_protected[main_idx] |= weighted_chars[main_idx] > 0
    contains_protected = list(is_protected)
    subtree_scores = [0.0] * len(nodes)
    for idx, parent, weight, _, n_styles, presentation, *_ in reversed(nodes):
        mean_score = weighted_chars[idx] / (n_chars[idx] or 1)
        decay = ATTENUATION ** (n_styles - 1)
        subtree_scores[idx] = max(
            mean_score, decay * mean_score + (1 - decay) * weight * presentation
        )
        if parent >= 0:
            weighted_chars[parent] += subtree_scores[idx] * n_chars[idx]
            n_chars[parent] += n_chars[idx]
            contains_protected[parent] |= contains_protected[idx]

    keep_subtree = []
    for idx, parent, *_ in nodes:
        is_important = subtree_scores[idx] >= threshold and (
            parent < 0 or keep_subtree[parent]
        )
        keep_subtree.append(contains_protected[idx] or is_important)
    return [
        is_protected[i] or (keep_subtree[i] and scores[i] >= threshold)
        for i in range(len(nodes))
    ]


def _read(pages: DataFrame, schema: str, use_declarations: bool) -> DataFrame:
    """Parse pages, replacing ``host`` and ``html`` with the outline or blocks schema columns."""
    passthrough_fields = pages.drop("host", "html").schema
    out_schema = StructType([*passthrough_fields, *StructType.fromDDL(schema)])
    parse = partial(
        _parse_pages,
        schema=to_arrow_schema(out_schema),
        use_declarations=use_declarations,
    )
    return pages.mapInArrow(parse, out_schema)


def _parse_pages(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, use_declarations: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            page = Page(row["html"])
            nodes = _build_nodes(page, row["host"], use_declarations)
            row["layout"] = _hash(repr(list(map(tuple, nodes))))
            if "blocks" in schema.names:
                row["blocks"] = [block[:2] for block in page.blocks]
            else:
                row |= _build_outline(page, nodes, row["layout"])
        yield pa.RecordBatch.from_pylist(rows, schema)


def _build_outline(page: Page, nodes: list[Node], layout_hash: int) -> dict:
    """Return a page's contribution to the style tree and a hash of its non-boilerplate content."""
    blocks = [(nodes[idx], _hash(text), len(text), n) for idx, text, n in page.blocks]
    content_digests = [
        digest for node, digest, *_ in blocks if node.weight == FULL_WEIGHT
    ]
    styles = (_hash(" ".join(container.layout)) for container in page.containers)
    return {
        "page": _hash(repr(content_digests), layout_hash),
        "nodes": nodes,
        "styles": [(node.node, style) for node, style in zip(nodes, styles)],
        "contents": sorted({(node.node, *fields) for node, *fields in blocks}),
    }


def _build_nodes(page: Page, host: str, use_declarations: bool) -> list[Node]:
    default_weights = [(FULL_WEIGHT, False)] * len(page.containers)
    nodes = []
    weights = _compute_container_weights(page) if use_declarations else default_weights
    for container, weight_fields in zip(page.containers, weights):
        parent_hash = nodes[container.parent].node if nodes else _hash(host)
        nodes.append(
            Node(_hash(container.label, parent_hash), container.parent, *weight_fields)
        )
    return nodes


def _compute_container_weights(page: Page) -> list[tuple[float, bool]]:
    """Return ``(weight, is_article)`` for each container, based on its markup declarations."""
    containers = page.containers

    def sum_subtrees(values: list[int]) -> list[int]:
        for idx in reversed(range(1, len(values))):
            values[containers[idx].parent] += values[idx]
        return values

    def propagate_down(flags: list[bool]) -> list[bool]:
        for idx in range(1, len(flags)):
            flags[idx] |= flags[containers[idx].parent]
        return flags

    def compute_subtree_stats(is_excluded: list[bool]) -> list[tuple[str, int, int]]:
        """Return each subtree's declaration, headline count and non-link character count."""
        n_chars = defaultdict(int)
        for idx, text, n_link_chars in page.blocks:
            n_chars[idx] += 0 if is_excluded[idx] else len(text) - n_link_chars
        headlines = [
            int(c.has_headline and not skip) for c, skip in zip(containers, is_excluded)
        ]
        sizes = sum_subtrees([n_chars[idx] for idx in range(len(containers))])
        return list(
            zip((c.declares for c in containers), sum_subtrees(headlines), sizes)
        )

    # Some sites wrap the whole page in a form, or name the wrapper after the sidebar it contains.
    stats = compute_subtree_stats([False] * len(containers))
    half = stats[0][2] / 2
    is_boilerplate = propagate_down(
        [d == "furniture" and not (h and n > half) for d, h, n in stats]
    )

    stats = compute_subtree_stats(is_boilerplate)
    half = stats[0][2] / 2
    is_article = [d == "article" and bool(h or n > half) for d, h, n in stats]
    is_main = (
        is_article
        if any(is_article)
        else [d == "main" and n > half for d, _, n in stats]
    )
    in_main = (
        propagate_down(list(is_main)) if any(is_main) else [True] * len(containers)
    )
    return [
        (
            (
                FURNITURE_WEIGHT
                if boilerplate
                else FULL_WEIGHT if inside else BESIDE_ARTICLE_WEIGHT
            ),
            article,
        )
        for boilerplate, inside, article in zip(is_boilerplate, in_main, is_article)
    ]


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
