"""Extract the main text of web pages with site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree by grouping their nodes by path. An element's
*presentation importance* is the entropy of its styles, the arrangements of its children. A text node's
*content importance* is the mean of 1 - H over its texts, where H is the entropy of a text's distribution over
the host's pages, normalized by the maximum for that page count. Both are near 0 for template boilerplate
and 1 for content that differs on every page. Branches without an important node are pruned, except for
the body text of a marked-up article.

Two stricter metrics apply only outside a page's main branch, since they would misclassify a syndicated
article as boilerplate. One computes the entropy over only the pages that contain the node, which detects the
template of a small section. The other counts a text across all hosts that have it at the same path, which
detects ads and notices that rotate too often to appear twice on one small host.

Entropy cannot detect boilerplate that varies between pages, such as reader comments, so blocks marked up
as boilerplate or comments are also removed. Words like "share" or "notice" in a class name are only a
prior. Inside the main branch, the importance scores override them wherever a node occurs on enough pages.
"""

import marshal
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    get,
    inline,
    lit,
    log,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripclock.frames import broadcast_if_small, require_columns
from tripclock.llm.arrays import Batches, split_batches_by_size
from tripclock.llm.page_structure import ROOT, PageStructure, BlockRole, hash_to_int64
from tripclock.llm.scratch import Materializer, scratch_tables
from tripclock.sources.folders import checkpoint

MIN_IMPORTANCE = 0.35
MIN_PAGES = 3

# The more styles an element has, the more its importance is weighted towards presentation over content.
_ATTENUATION = 0.9
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_NODE_KEY = ["host", "node"]
# Binary lifting: a node links only to its ancestors 1, 2, 4, ... levels up, so row size is near-linear in node count.
_NODES_SCHEMA = "content long, nodes array<struct<node: long, links: array<long>, is_text: boolean, features: array<long>>>"
_PACKED_SCHEMA = "packed binary"


class _NoiseFlags(NamedTuple):
    """Whether a branch is noise in each scope: its host's pages, the host's pages that contain it, and all pages."""

    in_host: bool = False
    in_section: bool = False
    across_hosts: bool = False


_SCOPES = _NoiseFlags._fields


def extract_main_text(
    pages: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    min_pages: int = MIN_PAGES,
    use_markup: bool = True,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``page_id``, ``url`` and ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.
    Null or empty HTML yields an empty text. Pages without a URL are treated as one host. Duplicate pages
    count once in the tree, and a node is classified only if it occurs on at least ``min_pages`` distinct
    pages. If all of a page's branches are noise, they are kept. Ties for the longest block go to the
    first. Other columns are ignored.
    """
    require_columns(pages, ("page_id", "url", "html"), "extracting main text")
    if min_pages < 2:
        raise ValueError("min_pages must be at least 2")
    with scratch_tables(pages.sparkSession) as materialize:
        trees = materialize(build_page_trees(pages))
        scored_nodes = compute_node_importance(trees, materialize).where(
            col("pages") >= min_pages
        )
        branches = _aggregate_subtrees(materialize(scored_nodes), F.max, _SCOPES)
        noise_flags = array(*[col(scope) < min_importance for scope in _SCOPES])
        # A host's pages with the same text nodes share a layout, so each branch list is bounded by one page's size.
        layouts = checkpoint(
            trees.select("host", "layout", explode("nodes.node").alias("node"))
            .distinct()
            .join(
                materialize(branches.select(*_NODE_KEY, noise_flags.alias("noise"))),
                _NODE_KEY,
            )
            .groupBy("layout")
            .agg(collect_list(struct("node", "noise")).alias("branches"))
        )

    @arrow_udf("string")
    def extract_text_udf(
        serialized_pages: pa.Array, page_branches: pa.Array
    ) -> pa.Array:
        texts = []
        for serialized_page, branch_list in zip(serialized_pages, page_branches):
            scored_flags = {
                branch["node"]: _NoiseFlags(*branch["noise"])
                for branch in branch_list.as_py() or ()
            }
            texts.append(
                _extract_page_text(
                    *marshal.loads(serialized_page.as_py()), scored_flags, use_markup
                )
            )
        return pa.array(texts, pa.string())

    parsed_pages = _parse_pages(pages, ["page_id", "url"], _PACKED_SCHEMA).join(
        broadcast_if_small(layouts), "layout", "left"
    )
    return parsed_pages.select(
        "page_id", "url", extract_text_udf("packed", "branches").alias("text")
    )


def compute_node_importance(trees: DataFrame, materialize: Materializer) -> DataFrame:
    """Merge page trees into one row per ``host`` and ``node``, with ``links``, a ``pages`` count and importance scores."""
    global_text_counts = materialize(
        _features(trees, ["content"])
        .where("is_text")
        .groupBy("node", "feature")
        .count()
        .where("count > 1")
    )
    n = col("n")
    num_pages = col("pages")
    num_features = col("kinds")
    is_text = col("is_text")
    presentation = 1 - zeroifnull(
        try_divide(F.sum(n * log(n)), F.sum(n) * log(F.sum(n)))
    )
    nodes = materialize(
        _features(trees, ["host", "content"])
        .groupBy(*_NODE_KEY, "links", "is_text", "feature")
        .agg(count("*").alias("n"), count_if(col("place") == 0).alias("pages"))
        .join(global_text_counts, ["node", "feature"], "left")
        .groupBy(*_NODE_KEY, "links", "is_text")
        .agg(
            F.sum(num_pages).alias("pages"),
            count("*").alias("kinds"),
            presentation.alias("presentation"),
            avg(log(n)).alias("entropy"),
            avg(1 / coalesce("count", lit(1))).alias("rarity"),
        )
    )
    # Materializing both join inputs and the result lets AQE split the skewed partitions of large hosts.
    hosts = nodes.where(col("node") == ROOT).select(
        "host", num_pages.alias("host_pages")
    )
    content_metrics = {
        "in_host": 1 - zeroifnull(try_divide("entropy", log("host_pages"))),
        "in_section": 1 - zeroifnull(try_divide("entropy", log(num_pages))),
        "across_hosts": col("rarity"),
        "texts": lit(1),
    }
    weighted_metrics = {
        name: when(is_text, num_features * value)
        for name, value in content_metrics.items()
    }
    subtree_totals = _aggregate_subtrees(
        materialize(nodes.join(hosts, "host").withColumns(weighted_metrics)),
        F.sum,
        list(weighted_metrics),
    )

    content_weight = when(is_text, 1.0).otherwise(F.pow(_ATTENUATION, num_features))
    style_score = (1 - content_weight) * col("presentation")
    importances = [
        F.round(style_score + content_weight * col(scope) / col("texts"), 9).alias(
            scope
        )
        for scope in _SCOPES
    ]
    return subtree_totals.select(*_NODE_KEY, "links", num_pages, *importances)


def build_page_trees(pages: DataFrame) -> DataFrame:
    """Return each page's ``host``, its ``content`` hash, and the ``nodes`` whose subtrees contain text."""
    return _parse_pages(pages, ["host"], _NODES_SCHEMA)


def _aggregate_subtrees(
    nodes: DataFrame, agg_func: Callable[[str], Column], metric_cols: Sequence[str]
) -> DataFrame:
    """Replace ``metric_cols`` of the materialized nodes with their sum or maximum over each node's subtree.

    Uses pointer doubling: in step k, every node propagates its partial aggregate to its ancestor 2^k levels
    up, so each step doubles the depth covered and adds at most one row per node.
    """
    other_cols = [
        name for name in nodes.columns if name not in (*_NODE_KEY, *metric_cols)
    ]
    for step in range(nodes.agg(F.max(size("links"))).first()[0] or 0):
        targets = posexplode(array_compact(array("node", get("links", step)))).alias(
            "handed_up", "node"
        )
        passthrough_aggs = [
            first(when(col("handed_up") == 0, col(name)), ignorenulls=True).alias(name)
            for name in other_cols
        ]
        exploded = nodes.select("host", targets, *metric_cols, *other_cols)
        nodes = exploded.groupBy(*_NODE_KEY).agg(
            *[agg_func(name).alias(name) for name in metric_cols], *passthrough_aggs
        )
    return nodes


class _Block(NamedTuple):
    node: int
    text: str
    marked: bool
    role: BlockRole
    noise: _NoiseFlags


def _extract_page_text(
    parents: Mapping[int, int],
    raw_blocks: Sequence[tuple],
    scored_flags: Mapping[int, _NoiseFlags],
    use_markup: bool,
) -> str:
    """Return one page's text without boilerplate. Nodes on too few pages inherit their nearest scored ancestor's flags."""
    flags_by_node = {ROOT: scored_flags.get(ROOT, _NoiseFlags())}
    for node, parent in parents.items():
        flags_by_node[node] = scored_flags.get(node, flags_by_node[parent])
    blocks = [
        _Block(node, text, marked and use_markup, BlockRole(*role), flags_by_node[node])
        for node, text, marked, *role in raw_blocks
    ]

    def is_hint_overridden(block: _Block) -> bool:
        return (
            block.role.only_hinted
            and block.node in scored_flags
            and not any(block.noise)
        )

    candidates = [
        b
        for b in blocks
        if (
            is_hint_overridden(b) if b.marked else b.role.running or not b.noise.in_host
        )
    ]
    in_main_branch = _build_main_branch_predicate(
        [block for block in candidates if not block.marked] or candidates, parents
    )
    content_blocks = [
        b
        for b in candidates
        if in_main_branch(b)
        or not (b.marked or b.noise.in_section or b.noise.across_hosts)
    ]
    return " ".join(
        block.text
        for block in content_blocks or (block for block in blocks if not block.marked)
    )


def _build_main_branch_predicate(
    blocks: Sequence[_Block], parents: Mapping[int, int]
) -> Callable[[_Block], bool]:
    """Return a predicate that checks whether a block is in the main branch, normally the marked-up article.

    Falls back to the smallest subtree that contains the headings, the paragraphs and the longest text,
    ignoring blocks that belong to the section's template.
    """
    if any(block.role.in_article for block in blocks):
        return lambda block: block.role.in_article
    candidates = [block for block in blocks if not block.noise.in_section]
    path_to_root = [
        (
            max(candidates, key=lambda block: len(block.text)).role.branch
            if candidates
            else ROOT
        )
    ]
    while path_to_root[-1] != ROOT:
        path_to_root.append(parents[path_to_root[-1]])
    # For each node, the height above the longest text of their lowest common ancestor (LCA).
    lca_heights = {node: height for height, node in enumerate(path_to_root)}
    for node, parent in parents.items():
        lca_heights.setdefault(node, lca_heights[parent])
    max_height = max(
        (lca_heights[block.node] for block in candidates if block.role.prose), default=0
    )
    return lambda block: lca_heights[block.node] <= max_height


def _features(trees: DataFrame, dedup_cols: list[str]) -> DataFrame:
    """Deduplicate pages on ``dedup_cols`` and explode them into one row per node and feature."""
    return (
        trees.groupBy(*dedup_cols)
        .agg(min_by("nodes", xxhash64("nodes")).alias("nodes"))
        .select(*dedup_cols, inline("nodes"))
        .select("*", posexplode("features").alias("place", "feature"))
    )


def _parse_pages(
    pages: DataFrame, passthrough_cols: list[str], output_ddl: str
) -> DataFrame:
    """Return each page's ``layout`` with its nodes or serialized blocks. Parsing twice is cheaper than storing texts."""
    parsed_schema = StructType.fromDDL(f"layout long, {output_ddl}")
    arrow_schema = to_arrow_schema(parsed_schema)
    extract_fields = _extract_nodes if output_ddl == _NODES_SCHEMA else _serialize_page

    def parse_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches):
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
                page = PageStructure(html.decode(errors="replace"))
                layout = hash_to_int64(
                    f"{host} {sorted({node for node, *_ in page.blocks})}"
                )
                rows.append({"layout": layout, **extract_fields(page, host)})
            parsed_batch = pa.RecordBatch.from_pylist(rows, arrow_schema)
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *parsed_batch.columns],
                [*passthrough_cols, *arrow_schema.names],
            )

    input_df = pages.select(
        "page_id",
        "url",
        regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1).alias("host"),
        coalesce("html", lit("")).cast("binary").alias("text"),
    )
    return input_df.mapInArrow(
        parse_batches,
        StructType([*input_df.select(passthrough_cols).schema, *parsed_schema]),
    )


def _extract_nodes(page: PageStructure, host: str) -> dict:
    """Return the content hash and node features: the child arrangement for elements, the texts for text nodes.

    Templates often include the site name, so the host is stripped from text features before hashing.
    """
    text_hashes, links = {}, {ROOT: []}
    for node, text, _ in page.blocks:
        text_hashes.setdefault(node, set()).add(hash_to_int64(text.replace(host, "")))
    for node, parent in page.parents.items():
        links[node] = ancestors = [parent]
        while len(ancestor_links := links[ancestors[-1]]) >= len(ancestors):
            ancestors.append(ancestor_links[len(ancestors) - 1])
    text_ancestors = set()
    for node, parent in reversed(page.parents.items()):
        if node in text_hashes or node in text_ancestors:
            text_ancestors.add(parent)

    nodes = [
        (node, links[node], False, [hash_to_int64(" ".join(page.styles[node]))])
        for node in text_ancestors
    ]
    nodes += [
        (node, links[node], True, list(features))
        for node, features in text_hashes.items()
    ]
    unmarked_blocks = [(node, text) for node, text, marked in page.blocks if not marked]
    content_blocks = unmarked_blocks or [
        block[:2] for block, role in zip(page.blocks, page.roles) if role.only_hinted
    ]
    return {
        "content": hash_to_int64(
            str([hash_to_int64(text, node) for node, text in content_blocks])
        ),
        "nodes": nodes,
    }


def _serialize_page(page: PageStructure, host: str) -> dict:
    """Serialize the page to an opaque binary value. It only passes through a join, so Spark need not inspect it."""
    return {
        "packed": marshal.dumps(
            (
                page.parents,
                [block + role for block, role in zip(page.blocks, page.roles)],
            )
        )
    }
