"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged into one tree. Layout and text repeated across a site are
treated as boilerplate, and branches with nothing else are pruned from each page. Entropy cannot
detect user comments, rotating ads or the menus of a single-page site, so link text and elements
whose markup identifies them as boilerplate get a prior weight of zero.

The tree is never collected: it is a distributed table of nodes, built by partial aggregation.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    length,
    lit,
    log,
    lower,
    regexp_extract,
    size,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from cellgauge.llm.batches import Batches, slice_text_batches
from cellgauge.llm.html_pages import extract_article_text, read_page
from cellgauge.llm.staging import staged
from cellgauge.operators.joins import LookupTable

# A node's presentation score is weighted by 1 - ATTENUATION ** (number of styles).
ATTENUATION = 0.9
# Important text with at least this many characters per page counts as prose, which prevents its
# ancestors from being pruned.
PROSE_CHARS = 80

_FEATURE_TYPE = pa.struct({"feature": pa.int64(), "chars": pa.int64()})
_NODE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "path": pa.list_(pa.int64()),
        "role": pa.string(),
        "is_title": pa.bool_(),
        "style": pa.int64(),
        "noise_chars": pa.int64(),
        "features": pa.list_(_FEATURE_TYPE),
    }
)
_BLOCK_TYPE = pa.struct({"node": pa.int64(), "text": pa.string()})
_PARSED_SCHEMA = pa.schema(
    {"nodes": pa.list_(_NODE_TYPE), "blocks": pa.list_(_BLOCK_TYPE)}
)
_PAGES_PER_BATCH = 256


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``.

    Text with importance below ``threshold`` is removed. HTML character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are separated by a blank line.

    Null or empty ``html`` yields empty text. A page without a host is treated as its own site.
    Duplicate rows each get a result, and a site with only copies of one page is scored on markup
    alone. Pages are never truncated, and other columns are ignored.
    """
    parsed = staged(parse_pages(pages), "parsed-pages")
    noisy_nodes = build_site_style_tree(parsed, threshold).where(
        col("noisy_text") | col("noisy_branch")
    )

    # Pages with the same nodes share one row of noisy node IDs, bounded by the size of one page.
    parsed = parsed.withColumn("layout", xxhash64("nodes.node"))
    noise_by_layout = (
        parsed.select("layout", explode("nodes.node").alias("node"))
        .distinct()
        .join(noisy_nodes, "node")
        .groupBy("layout")
        .agg(
            collect_list(when(col("noisy_text"), col("node"))).alias("texts"),
            collect_list(when(col("noisy_branch"), col("node"))).alias("branches"),
        )
    )
    node_structs = arrays_zip(
        *[col("nodes")[name].alias(name) for name in ("node", "path", "role")]
    )
    flagged = LookupTable(noise_by_layout, ["layout"]).attach(
        parsed.select(
            "page_id", "url", "layout", node_structs.alias("nodes"), "blocks"
        ),
        "left",
    )
    key_fields = parsed.select("page_id", "url").schema
    schema = StructType([*key_fields, StructField("text", StringType())])
    return flagged.mapInArrow(_prune_batches, schema).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``page_id``, ``url`` and ``html`` rows into each page's site, nodes and text blocks."""
    host = regexp_extract(
        "url", r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    site = when(host != "", lower(host)).otherwise(xxhash64("html").cast("string"))
    with_site = pages.select("page_id", "url", site.alias("site"), "html")
    schema = StructType(
        [*with_site.drop("html").schema, *from_arrow_schema(_PARSED_SCHEMA)]
    )
    return with_site.mapInArrow(_parse_batches, schema)


def build_site_style_tree(parsed: DataFrame, threshold: float) -> DataFrame:
    """Aggregate parsed pages into one row per ``site`` and ``node``, with scores from 0 to 1.

    ``presentation`` is the entropy of the node's styles. ``content`` is one minus the entropy of
    its blocks across the site's pages, scaled by the fraction of text not marked up as noise.
    ``importance`` is the content score of its whole subtree, boosted by style diversity. Entropies
    use the site's page count as the logarithm base.
    """
    nodes = staged(_merge_nodes(parsed), "style-tree")
    page_counts = nodes.where(size("path") == 1).select(
        "site", col("pages").alias("site_pages")
    )

    def normalize_entropy(nats: Column) -> Column:
        return coalesce(try_divide(nats, log("site_pages")), lit(0.0))

    prior = 1 - col("noise_chars") / col("chars")
    nodes = nodes.join(page_counts, "site").withColumns(
        {
            "presentation": normalize_entropy(col("style_nats")),
            "content": prior * (1 - normalize_entropy(col("feature_nats"))),
        }
    )
    is_important = col("content") >= threshold
    varied_sites = nodes.where(
        is_important & (col("chars") >= PROSE_CHARS * col("site_pages"))
    )
    varied_sites = varied_sites.select("site", lit(True).alias("varied")).distinct()
    nodes = nodes.join(varied_sites, "site", "left")
    # If no prose varies across a site, its pages are duplicates and repetition is no sign of noise.
    use_prior = isnull("varied") | col("is_title")
    nodes = nodes.withColumn(
        "content", when(use_prior, prior).otherwise(col("content"))
    )

    is_prose = (
        use_prior | col("is_headline") | (col("chars") >= PROSE_CHARS * col("pages"))
    )
    branches = (
        nodes.where(col("chars") > 0)
        .withColumn("node", explode("path"))
        .groupBy("node")
        .agg(
            (F.sum(col("content") * col("chars")) / F.sum("chars")).alias("below"),
            bool_or(is_important & is_prose).alias("holds_prose"),
        )
    )
    style_diversity = (1 - F.pow(lit(ATTENUATION), "styles")) * col("presentation")
    importance = col("below") + (1 - col("below")) * style_diversity
    return nodes.join(branches, "node").select(
        *["site", "node", "path", "pages", "presentation", "content"],
        importance.alias("importance"),
        coalesce(~is_important, lit(False)).alias("noisy_text"),
        ((importance < threshold) & ~col("holds_prose")).alias("noisy_branch"),
    )


def _merge_nodes(parsed: DataFrame) -> DataFrame:
    """Compute node statistics, pre-aggregating by style and block hash to avoid large-site skew."""
    nodes = parsed.select("site", inline("nodes"))
    pages, chars = col("pages"), col("chars")
    group_keys = ["site", "node", "path", "is_title", "is_headline"]
    style_stats = (
        nodes.withColumn("is_headline", col("role").eqNullSafe("headline"))
        .groupBy(*group_keys, "style")
        .agg(count("*").alias("pages"), F.sum("noise_chars").alias("noise_chars"))
        .groupBy(*group_keys)
        .agg(
            F.sum(pages).alias("pages"),
            count("*").alias("styles"),
            F.sum("noise_chars").alias("noise_chars"),
            (log(F.sum(pages)) - F.sum(pages * log(pages)) / F.sum(pages)).alias(
                "style_nats"
            ),
        )
    )
    feature_stats = (
        nodes.select("node", inline("features"))
        .groupBy("node", "feature")
        .agg(count("*").alias("pages"), F.sum(chars).alias("chars"))
        .groupBy("node")
        .agg(
            F.sum(chars).alias("chars"),
            (F.sum(chars * log(pages)) / F.sum(chars)).alias("feature_nats"),
        )
    )
    return style_stats.join(feature_stats, "node", "left")


def _parse_batches(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, "html"):
        html_docs = batch["html"].fill_null("").to_pylist()
        pages = list(map(read_page, batch["site"].to_pylist(), html_docs))
        result = batch.drop_columns("html")
        for field in _PARSED_SCHEMA:
            values = pa.array([page[field.name] for page in pages], field.type)
            result = result.append_column(field, values)
        yield result


def _prune_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
            pages = batch.slice(start, _PAGES_PER_BATCH)
            rows = pages.select(["nodes", "blocks", "texts", "branches"]).to_pylist()
            texts = pa.array(map(_extract_pruned_text, rows), pa.string())
            yield pages.select(["page_id", "url"]).append_column("text", texts)


def _extract_pruned_text(page: dict) -> str:
    noisy_branches = set(page["branches"] or ())
    pruned_ids = {
        node["node"]
        for node in page["nodes"]
        if not noisy_branches.isdisjoint(node["path"])
    }
    pruned_ids.update(page["texts"] or ())
    return extract_article_text(
        page["nodes"], [b for b in page["blocks"] if b["node"] not in pruned_ids]
    )
