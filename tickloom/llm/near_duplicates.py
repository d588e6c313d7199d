"""Group near-duplicate documents using LSH banding, exact verification and connected components.

No bucket is capped, collected into a single task or expanded into all its pairs:

1. Identical texts are deduplicated into one *node*. Nodes that share an LSH band are *candidates*.
2. Each candidate is compared with the *hub* of each of its buckets: the member with the most bucket
   collisions. This resolves a large cluster of near duplicates in linear time.
3. A bucket that still spans several groups may contain more edges. Lossless prefix and positional
   filters (Xiao et al., 2008) select the pairs that could match. For any two groups, the most
   likely pairs are compared first, and the rest only if none of those match.

Every edge is verified on the full shingle sets, with each shingle represented by a 64-bit hash.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import with_kernel_columns, unique_column_name, text_or_empty
from tickloom.llm.components import connected_components
from tickloom.llm.sketches import band_keys, bands_needed, hash_shingles
from tickloom.llm.words import as_lists
from tickloom.operators.checks import require_positive
from tickloom.sources.storage import materialize

# Factor by which the sampled fraction of nodes grows with each wave (round) of comparisons.
_WAVE_GROWTH = 32

# Prefix index rows with the same values in these columns form a *posting group*.
_POSTING_GROUP_KEY = ("shingle", "group", "size")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    miss_chance: float = 1e-6,
    first_wave: int = 4096,
) -> DataFrame:
    """Group texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the row's connected component), ``kept`` (whether the two ids are equal), the text's SHA-256
    ``digest``, and ``group``, a surrogate key that distinguishes groups even when ids collide.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    forms a single shingle. A null, empty or blank text has no shingles and matches nothing.
    Matching is by text, not id: duplicate rows get the same result, sharing an id does not connect
    different texts, and a null id is the smallest only if the group has no other. Other columns are
    ignored, and empty input returns no rows.

    ``miss_chance`` is the approximate LSH false negative rate for a pair exactly at the threshold;
    it is far lower for more similar pairs. ``first_wave`` only controls how comparisons are batched
    within very large groups.
    """
    require_positive(shingle_words=shingle_words, first_wave=first_wave)
    if not (50 <= percent <= 100 and 0 < miss_chance < 1):
        raise ValueError(
            "percent must be from 50 to 100, and miss_chance between 0 and 1"
        )
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", _text_digest()
    )
    sketches = _build_sketch_nodes(
        texts, shingle_words, bands_needed(percent / 100, miss_chance)
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("node", "doc_id", "n_shingles", "bands")
            )
        )
    )
    candidates = _find_candidates(nodes)
    shingle_sets = _build_shingle_sets(
        nodes.join(candidates, "node", "left_semi"), texts, shingle_words
    )

    def verify_and_merge(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        return _merged(groups, _verify_pairs(pairs, shingle_sets, percent))

    singleton_groups = candidates.selectExpr("node", "node AS group")
    groups = verify_and_merge(singleton_groups, _pairs_with_hubs(candidates, percent))
    prefix_index = _build_prefix_index(
        shingle_sets.join(
            _find_unresolved_nodes(candidates, groups), "node", "left_semi"
        ),
        percent,
    )
    groups = verify_and_merge(
        groups, _best_candidate_pairs(prefix_index.join(groups, "node"))
    )
    for wave_filter in _build_wave_filters(prefix_index, first_wave):
        groups = verify_and_merge(
            groups, _all_candidate_pairs(prefix_index.join(groups, "node"), wave_filter)
        )
    return _assign_components(sketches, nodes, groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by the smaller text digest,
    then by the row's JSON sort order. Texts with no words are only deduplicated by id and text.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    retained_keys = materialize(
        find_near_duplicates(docs, shingle_words, percent)
        .filter("kept")
        .groupBy("group", "doc_id", F.when(F.isnull("group"), F.col("digest")))
        .agg(_row_key(F.min("digest")).alias(key_col))
        .select(key_col)
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct(docs.drop("text")["*"]))
    )
    return (
        docs.withColumn(key_col, _row_key(_text_digest()))
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .join(retained_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _row_key(digest: Column) -> Column:
    """Build a non-null join key from the digest and id. The digest alone would cause skew."""
    return F.concat(digest, F.concat_ws("", "doc_id").cast("binary"))


def _build_sketch_nodes(
    texts: DataFrame, shingle_words: int, n_bands: int
) -> DataFrame:
    def compute_sketches(chunk: pa.Array) -> list:
        shingles, offsets = hash_shingles(chunk, shingle_words)
        keys = band_keys(shingles, offsets, n_bands)
        return [
            np.diff(offsets),
            as_lists(keys.ravel(), n_bands * np.arange(len(offsets))),
        ]

    sketches = with_kernel_columns(
        texts, compute_sketches, "n_shingles long, bands array<long>"
    ).drop("text")
    return materialize(sketches.withColumn("node", F.monotonically_increasing_id()))


def _explode_bands(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("band", F.explode("bands")).drop("bands")


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share buckets, with those ``bands`` and their total size as ``weight``."""
    members = _explode_bands(nodes.selectExpr("node", "n_shingles AS size", "bands"))
    shared_buckets = materialize(members.groupBy("band").count().filter("count > 1"))
    return materialize(
        members.join(shared_buckets, "band")
        .groupBy("node", "size")
        .agg(F.collect_list("band").alias("bands"), F.sum("count").alias("weight"))
    )


def _build_shingle_sets(
    nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute the nodes' ``shingles``. Storing them for all texts would double the corpus size."""

    def compute_shingles(chunk: pa.Array) -> list[pa.Array]:
        hashes, offsets = hash_shingles(chunk, shingle_words)
        return [as_lists(hashes.view(np.int64), offsets)]

    join_key = _row_key(F.col("digest")).alias("key")
    distinct_texts = texts.select(join_key, "text").dropDuplicates(["key"])
    node_texts = distinct_texts.join(nodes.select(join_key, "node"), "key")
    return materialize(
        with_kernel_columns(
            node_texts, compute_shingles, "shingles array<long>"
        ).select("node", "shingles")
    )


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return ``group_a`` and ``group_b`` for node pairs ``(a, b)`` meeting the Jaccard threshold."""
    joined = pairs.join(shingle_sets.toDF("a", "ours"), "a").join(
        shingle_sets.toDF("b", "theirs"), "b"
    )
    overlap_sql = "size(array_intersect(ours, theirs))"
    total_size_sql = "(size(ours) + size(theirs))"
    similar_pairs = joined.filter(
        f"{100 + percent}L * {overlap_sql} >= {percent}L * {total_size_sql}"
    )
    return materialize(similar_pairs.select("group_a", "group_b"))


def _merged(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by ``edges`` and return each node's updated group."""
    if edges.isEmpty():
        return groups
    group_mapping = connected_components(edges.toDF("a", "b")).toDF("group", "merged")
    members = groups.join(group_mapping, "group", "left")
    return materialize(members.selectExpr("node", "coalesce(merged, group) AS group"))


def _pairs_with_hubs(candidates: DataFrame, percent: int) -> DataFrame:
    """Pair each candidate ``a`` with the hub ``b`` of each of its buckets, with a size filter."""
    members = _explode_bands(candidates)
    max_weight_member = F.max(F.struct("weight", "node", "size"))
    hubs = materialize(members.groupBy("band").agg(max_weight_member.alias("hub")))
    return (
        members.join(hubs, "band")
        .filter(f"100 * least(size, hub.size) >= {percent} * greatest(size, hub.size)")
        .selectExpr("node AS a", "hub.node AS b")
        .filter("a != b")
        .distinct()
        .selectExpr("*", "a AS group_a", "b AS group_b")
    )


def _find_unresolved_nodes(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Return members of buckets with a node pair that is not yet compared or connected."""
    members = _explode_bands(candidates.join(groups, "node"))
    is_unresolved = (F.min("group") != F.max("group")) & (F.count("*") > 2)
    unresolved_buckets = (
        members.groupBy("band").agg(is_unresolved.alias("is_open")).filter("is_open")
    )
    return members.join(materialize(unresolved_buckets), "band").select("node")


def _build_prefix_index(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Index each node by the shingles that could be the rarest it shares with a similar node.

    For the rarest shared shingle, the overlap is at most the number of the node's shingles that are
    at least as frequent. This gives ``reach``, an upper bound on the matching node's ``size``.
    """
    postings = shingle_sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    return materialize(
        postings.join(shared_shingles, "shingle")
        .withColumn("overlap", F.row_number().over(frequency_window).cast("long"))
        .filter(f"100 * overlap >= {percent}L * size")
        .selectExpr(
            "shingle", "node", "size", f"{100 + percent} * overlap DIV {percent} - size"
        )
        .toDF("shingle", "node", "size", "reach")
    )


def _build_wave_filters(prefix_index: DataFrame, first_wave: int) -> list[Column]:
    """Build predicates that split the nodes into random batches of increasing size.

    Nodes connected in one wave are never compared again, so most of a large, well-connected group
    is merged in the early waves, before the larger batches are paired.
    """
    max_postings = (
        prefix_index.groupBy("shingle").count().agg(F.max("count")).first()[0] or 0
    )
    boundaries = [1.0]
    while max_postings * boundaries[0] > first_wave:
        boundaries.insert(0, boundaries[0] / _WAVE_GROWTH)
    hash_fraction = F.shiftrightunsigned(F.xxhash64("node"), 12) / 2**52
    return [
        (low <= hash_fraction) & (hash_fraction < high)
        for low, high in itertools.pairwise([0.0, *boundaries])
    ]


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(
        *(name if name == "shingle" else f"{name}_{suffix}" for name in df.columns)
    )


def _join_posting_groups(prefix_index: DataFrame) -> DataFrame:
    """Pair posting groups of different node groups whose ``best`` rows meet both size bounds.

    Joining posting groups instead of individual rows keeps the cost independent of group size. Side
    ``b`` has the smaller texts, so its ``reach`` must be at least its own size.
    """
    max_reach_posting = F.max(F.struct("reach", "node")).alias("best")
    posting_groups = materialize(
        prefix_index.groupBy(*_POSTING_GROUP_KEY).agg(max_reach_posting)
    )
    return (
        _suffix_columns(posting_groups, "a")
        .join(
            _suffix_columns(posting_groups.filter("size <= best.reach"), "b"), "shingle"
        )
        .filter("group_a != group_b AND size_b <= size_a")
        .filter("size_a <= best_b.reach AND size_b <= best_a.reach")
    )


def _best_candidate_pairs(prefix_index: DataFrame) -> DataFrame:
    """Select the candidate pair with the highest ``reach`` per group pair and smaller text size."""
    best_pair = F.max(F.struct("best_b", "best_a")).alias("pair")
    pairs = (
        _join_posting_groups(prefix_index)
        .groupBy("group_a", "group_b", "size_b")
        .agg(best_pair)
    )
    return pairs.selectExpr(
        "pair.best_a.node AS a", "pair.best_b.node AS b", "group_a", "group_b"
    )


def _all_candidate_pairs(prefix_index: DataFrame, wave_filter: Column) -> DataFrame:
    """Return the wave's cross-group pairs that share a prefix shingle and meet both size bounds."""
    pairs = _join_posting_groups(prefix_index)
    for side, postings in (
        ("b", prefix_index.filter(wave_filter)),
        ("a", prefix_index),
    ):
        pairs = pairs.join(
            _suffix_columns(postings, side),
            _suffix_columns(postings.select(*_POSTING_GROUP_KEY), side).columns,
        )
    eligible_pairs = pairs.filter("size_a <= reach_b AND size_b <= reach_a")
    return eligible_pairs.selectExpr(
        "node_a AS a", "node_b AS b", "group_a", "group_b"
    ).distinct()


def _assign_components(
    sketches: DataFrame, nodes: DataFrame, groups: DataFrame
) -> DataFrame:
    members = nodes.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    min_doc_ids = materialize(
        members.groupBy("group").agg(F.min("doc_id").alias("smallest"))
    )
    labels = members.join(min_doc_ids, "group").select("digest", "group", "smallest")
    component_id = F.coalesce("smallest", "doc_id")
    return sketches.join(labels, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
        "group",
    )
