"""Near-duplicate detection with MinHash LSH, exact Jaccard verification and connected components.

The result is equivalent to verifying every pair in every LSH bucket, without enumerating all of
those pairs:

1. Documents with identical shingle sets are deduplicated into a single node.
2. Each node is verified against the leader (minimum node id) of each of its buckets. This links
   most near-duplicates.
3. Where a leader's candidates still span several components, counting the shingles private to each
   component prunes most of them, such as pages that only share boilerplate.
4. The rest are compared in tiles of bounded size, skipping pairs within the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewalk.llm import jaccard
from edgewalk.llm.jaccard import JaccardVerifier
from edgewalk.llm.minhash import SKETCH_SCHEMA, CirculantMinHash
from edgewalk.llm.rows import (
    add_columns,
    join_on_row_key,
    row_key,
    checkpoint_as_table,
    unique_column_name,
)
from edgewalk.operators.components import connected_components
from edgewalk.plans.checkpoints import CountedFrame
from edgewalk.plans.lookup import sparse_join
from edgewalk.plans.skew import skew_join

DEFAULT_MINHASH = CirculantMinHash()
# Each text counts as at least this many shingles when sizing tiles, which bounds the rows per tile.
_MIN_WEIGHT = 512


def find_near_duplicates(
    docs: DataFrame, percent: int = 75, minhash: CirculantMinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs (doc_id, text)``.

    Documents are linked if the Jaccard similarity of their full-text shingle sets is at least
    ``percent``. ``component_id`` is the minimum id in the connected component, and that document
    is marked ``kept``. Null texts and texts with no words are never linked.

    Rows are compared by text, so duplicate rows get the same result and sharing an id does not link
    rows. A row with a null id is kept only if every id in its component is null. Other columns are
    ignored, and empty input returns an empty result.
    """
    return _group_near_duplicates(docs, JaccardVerifier(minhash, percent)).drop(
        "row", "component"
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, minhash: CirculantMinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Deduplicate to one row per :func:`find_near_duplicates` component, preserving all columns.

    The row with the minimum id is kept, with ties broken by ascending text. Rows with no words
    are never grouped and are all kept.
    """
    duplicates = checkpoint_as_table(
        _group_near_duplicates(docs, JaccardVerifier(minhash, percent)).filter(
            "component IS NOT NULL"
        )
    ).df
    min_id_rows = duplicates.filter("kept").select("row", "component")
    tied_components = (
        min_id_rows.groupBy("component").count().filter("count > 1").drop("count")
    )
    tied_keys = checkpoint_as_table(
        skew_join(min_id_rows, tied_components, ["component"]).distinct()
    )
    excluded_keys = (
        duplicates.filter("NOT kept")
        .select("row")
        .union(tied_keys.df.select("row"))
        .distinct()
    )
    retained_docs = join_on_row_key(docs, excluded_keys, "left_anti")
    if not tied_keys.rows:
        return retained_docs
    component_col = unique_column_name()
    rank_col = unique_column_name()
    tied_docs = join_on_row_key(
        docs, tied_keys.df.withColumnRenamed("component", component_col), "inner"
    )
    window = Window.partitionBy(component_col).orderBy("text")
    resolved_ties = tied_docs.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) == 1
    )
    return retained_docs.union(resolved_ties.drop(component_col, rank_col))


def _group_near_duplicates(docs: DataFrame, verifier: JaccardVerifier) -> DataFrame:
    """Return the duplicate report plus the ``row`` key and ``component`` (null for singletons)."""
    docs = docs.select("doc_id", "text")
    keyed_docs = docs.withColumn("row", row_key())
    sketches = checkpoint_as_table(
        add_columns(keyed_docs, "text", verifier.minhash.sketch, SKETCH_SCHEMA).drop(
            "text"
        )
    )
    nodes = checkpoint_as_table(_deduplicate_shingle_sets(sketches.df))

    duplicate_nodes = skew_join(
        nodes, _find_components(docs, nodes.df, verifier), ["node"], "left"
    )
    duplicate_nodes = duplicate_nodes.filter("component IS NOT NULL OR copies > 1")
    members = checkpoint_as_table(
        duplicate_nodes.selectExpr(
            "digest", "doc_id", "coalesce(component, node) component"
        )
    )
    component_ids = members.df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    components_by_digest = skew_join(members, component_ids, ["component"]).drop(
        "doc_id"
    )

    return skew_join(sketches, components_by_digest, ["digest"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "component_id IS NULL OR component_id <=> doc_id AS kept",
        "row",
        "component",
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Create one node per distinct non-empty set. Ids are nondeterministic until checkpointed."""
    representative_cols = [
        F.any_value(name).alias(name) for name in ("row", "n_shingles", "buckets")
    ]
    nodes = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = nodes.agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        *representative_cols,
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _find_components(
    docs: DataFrame, nodes: DataFrame, verifier: JaccardVerifier
) -> CountedFrame:
    """Return ``(node, component)`` for nodes with at least one verified link."""
    leader_pairs = checkpoint_as_table(_pair_with_bucket_leaders(nodes))
    paired_ids = leader_pairs.df.selectExpr(
        "explode(array(leader, node)) AS node"
    ).distinct()
    paired_nodes = sparse_join(
        nodes.select("node", "n_shingles", "row"), paired_ids, ["node"]
    )
    texts = checkpoint_as_table(
        join_on_row_key(docs, paired_nodes, "inner")
        .drop("doc_id")
        .dropDuplicates(["node"])
    )

    text_pairs = _join_texts(leader_pairs, texts)
    components = _components_from_links(
        verifier.similar_pairs(text_pairs).selectExpr("node AS src", "leader AS dst")
    )

    unresolved = _filter_multi_component_groups(
        _with_component(leader_pairs, components)
    )
    if unresolved.rows:
        unresolved_nodes = unresolved.df.select("node", "component").distinct()
        texts = checkpoint_as_table(sparse_join(texts.df, unresolved_nodes, ["node"]))
        candidates = skew_join(
            unresolved, _filter_candidate_nodes(texts.df, verifier), ["node"]
        )
        unresolved = _filter_multi_component_groups(candidates.drop("largest"))
    if not unresolved.rows:
        return components
    tiled_texts = skew_join(
        _assign_tiles(unresolved.df), texts.select("node", "text"), ["node"]
    )
    return _components_from_links(
        components.df.toDF("src", "dst").union(verifier.tile_links(tiled_texts))
    )


def _pair_with_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each bucket's minimum node with its other members, as distinct ``(leader, node)``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.expr("count(1) size")
    )
    leader_pairs = sparse_join(
        members, buckets.filter("size > 1").drop("size"), ["bucket"]
    )
    return leader_pairs.filter("node <> leader").select("leader", "node").distinct()


def _join_texts(leader_pairs: CountedFrame, texts: CountedFrame) -> DataFrame:
    pairs_with_text = skew_join(leader_pairs, texts.select("node", "text"), ["node"])
    leader_texts = texts.select("node AS leader", "text AS other_text")
    return skew_join(
        CountedFrame(pairs_with_text, leader_pairs.rows), leader_texts, ["leader"]
    )


def _components_from_links(links: DataFrame) -> CountedFrame:
    return checkpoint_as_table(
        connected_components(checkpoint_as_table(links).df).selectExpr(
            "vertex AS node", "component"
        )
    )


def _with_component(leader_pairs: CountedFrame, components: CountedFrame) -> DataFrame:
    labelled_pairs = skew_join(leader_pairs, components, ["node"], "left")
    return labelled_pairs.withColumn("component", F.coalesce("component", "node"))


def _filter_multi_component_groups(leader_pairs: DataFrame) -> CountedFrame:
    """Keep leader groups that span multiple components and add each one's ``largest`` component."""
    leader_pairs = checkpoint_as_table(leader_pairs)
    groups = leader_pairs.df.groupBy("leader", "component").count().groupBy("leader")
    groups = groups.agg(
        F.expr("max_by(component, count) AS largest"), F.expr("count(1) AS parts")
    )
    return checkpoint_as_table(
        skew_join(leader_pairs, groups.filter("parts > 1").drop("parts"), ["leader"])
    )


def _filter_candidate_nodes(texts: DataFrame, verifier: JaccardVerifier) -> DataFrame:
    """Return nodes that share enough shingles with other components to reach the threshold.

    A node is ``tight`` if it would still meet the threshold with twice as many private shingles.
    In any linked pair, the node with fewer private shingles is always tight.
    """
    total_shingles = texts.agg(F.sum("n_shingles")).first()[0]
    private_counts = verifier.private_counts(texts.drop("n_shingles"), total_shingles)
    shingle_counts = (
        texts.select("node", "n_shingles")
        .join(private_counts, "node", "left")
        .fillna(0)
    )
    size = F.col("n_shingles")
    n_private = F.col("private")
    candidates = shingle_counts.filter(verifier.holds(size - n_private, size))
    return candidates.select(
        "node",
        "n_shingles",
        verifier.holds(size - n_private, size + n_private).alias("tight"),
    )


def _assign_tiles(leader_pairs: DataFrame) -> DataFrame:
    """Assign nodes to tiles so that every pair that could add a new link shares a tile.

    A group's probe side is its nodes outside the largest component. ``tight`` probes must be
    compared with the whole group, and other probes only with its ``tight`` nodes.
    """
    outside_largest = leader_pairs.filter("component <> largest")
    probes = outside_largest.selectExpr("*", "true AS probe", "tight AS lane")
    lane_expr = "explode(IF(tight, array(true, false), array(true))) AS lane"
    join_sides = probes.union(leader_pairs.selectExpr("*", "false AS probe", lane_expr))

    block_fraction = (
        F.greatest("n_shingles", F.lit(_MIN_WEIGHT)) / jaccard.BLOCK_SHINGLES
    )
    grid_sizes = join_sides.groupBy("leader", "lane").agg(
        F.ceil(F.sum(F.when(F.col("probe"), block_fraction))).alias("height"),
        F.ceil(F.sum(F.when(~F.col("probe"), block_fraction))).alias("width"),
    )
    assignments = skew_join(
        join_sides, grid_sizes.dropna(), ["leader", "lane"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(node), IF(probe, height, width)) AS own",
        "explode(sequence(0L, IF(probe, width, height) - 1)) AS other",
    )
    tile_expr = (
        "xxhash64(leader, lane, IF(probe, own, other), IF(probe, other, own)) AS tile"
    )
    return assignments.selectExpr(tile_expr, "probe", "component", "node")
