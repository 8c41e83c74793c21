"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

A single tree cannot hold a whole corpus, so the shingle sets are first assigned to blocks such that
every similar pair shares a block, and the blocks are split into tiles that fit in memory:

1. Identical sets are deduplicated, with the lowest document id as their representative.
2. A set is pruned if too many of its shingles occur in no other document for it to reach the threshold.
3. Two similar sets share one of their rarest shingles (the prefix filter of Chaudhuri, Ganti and
   Kaushik, ICDE 2006). Each such shingle assigns a set to the block keyed by the lowest id containing
   that shingle, so near-duplicates are compared once or twice rather than once per shingle.
4. Two sets that first co-occur in a block share none of their rarer shingles. A set is flagged `aloof` there if
   it has too many of those to match even a set like itself. Two `aloof` sets cannot match, so pages that only
   share a template are never compared (the positional filter of Xiao, Wang, Lin and Yu, WWW 2008).
5. Within each tile, a dual traversal of signature trees finds the pairs; see `signature_tree`.

Nothing is capped or sampled. A document's set contains its distinct runs of `width` words, with A to Z
lowercased. A shorter text is a single shingle. A text that is null or has no words has an empty set and,
like a row without `doc_id`, matches nothing. `doc_id` is read as a 64-bit integer. A very long text
is held in memory in full, at roughly twenty times its size.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    struct,
    when,
)

from scanlane.llm.batches import select_id_and_text
from scanlane.llm.shingles import (
    count_singleton_shingles,
    compute_set_profiles,
    compute_shingle_arrays,
)
from scanlane.llm.signature_tree import (
    Node,
    build_balanced_tree,
    build_leaves,
    find_component_roots,
    find_similar_members,
)
from scanlane.operators.components import connected_components
from scanlane.operators.skew import estimate_hot_keys, join_groups, salted_join
from scanlane.sources.scratch import stage, staged_result

# Approximate number of shingles per tile. A small set counts as `_MIN_WEIGHT`, to bound the sets per tile.
TILE_SHINGLES = 2**17
_MIN_WEIGHT = 256
# Tiles that are only compared with their block's hub are smaller by this factor.
_HUB_TILE_RATIO = 8


@staged_result
def similarity_components(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `representative_id` for each input row.

    Documents are linked if their Jaccard similarity is at least `threshold`. `component_id` is the lowest
    id in the connected component, and `representative_id` the lowest id with an identical set. Both
    are a document's own id if it has no links. The cost of a near-duplicate cluster scales with its size,
    not with its number of pairs.
    """
    ratio = _threshold_fraction(width, threshold)
    profiles, classes, sets = _deduplicate_sets(docs, width, ratio)
    components = connected_components(_find_spanning_edges(sets, ratio, tile_shingles))
    labelled_classes = classes.join(
        components, col("representative_id") == col("member"), "left"
    )
    return _map_to_representatives(profiles, labelled_classes).select(
        "doc_id",
        "n_shingles",
        when(_is_linkable(), coalesce("group_id", "representative_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        "representative_id",
    )


def find_similar_pairs(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct sets, and map each document to its set's representative.

    Returns (`left_id`, `right_id`, `n_common`, `similarity`) for pairs of representatives, with the lower id
    on the left, and (`doc_id`, `representative_id`) for every input row. Near-duplicates produce very many
    pairs, so prefer `similarity_components` if only the clusters are needed.
    """
    ratio = _threshold_fraction(width, threshold)
    profiles, classes, sets = _deduplicate_sets(docs, width, ratio)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids, sizes, left_tree, right_tree = _build_tile_trees(tile)
        matches = np.array(
            list(find_similar_members(left_tree, right_tree, ratio)), np.int64
        ).reshape(-1, 3)
        (left, right), n_common = np.sort(matches[:, :2]).T, matches[:, 2]
        similarity = n_common / (sizes[left] + sizes[right] - n_common)
        return pa.table(
            {
                "left_id": ids[left],
                "right_id": ids[right],
                "n_common": n_common,
                "similarity": similarity,
            }
        )

    members = _assign_blocks(sets, ratio).withColumn("with_hub", lit(False))
    pairs = _load_tiles(_assign_tile_pairs(members, tile_shingles), sets).applyInArrow(
        find_tile_pairs,
        "left_id bigint, right_id bigint, n_common bigint, similarity double",
    )
    return pairs.distinct(), _map_to_representatives(profiles, classes).select(
        "doc_id", "representative_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each component, and all documents without a match."""
    components = similarity_components(docs, width=width, threshold=threshold)
    duplicates = components.filter("component_id != doc_id").select("doc_id")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _threshold_fraction(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _is_linkable() -> Column:
    return col("doc_id").isNotNull() & (col("n_shingles") > 0)


def _can_reach_threshold(overlap: Column, ratio: Fraction) -> Column:
    """Check whether a set of size `n_shingles` can reach the threshold with this overlap."""
    return (
        overlap.cast("bigint") * ratio.denominator
        >= col("n_shingles") * ratio.numerator
    )


def _deduplicate_sets(
    docs: DataFrame, width: int, ratio: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's profile, the equivalence classes of identical sets, and the candidate sets for matching."""
    texts = select_id_and_text(docs)
    profiles = stage(compute_set_profiles(texts, width))
    classes = stage(
        profiles.groupBy("fingerprint", "n_shingles").agg(
            F.min("doc_id").alias("representative_id"), count("*").alias("copies")
        )
    )
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = (
        classes.selectExpr("representative_id as doc_id", "n_shingles")
        .filter(_is_linkable())
        .join(count_singleton_shingles(texts, width, total_shingles), "doc_id", "left")
        .filter(_can_reach_threshold(expr("n_shingles - coalesce(n_lone, 0)"), ratio))
    )
    candidate_texts = texts.join(
        stage(candidates.select("doc_id")), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return profiles, classes, stage(compute_shingle_arrays(candidate_texts, width))


def _map_to_representatives(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    members = join_groups(
        profiles, classes.drop("n_shingles"), ["fingerprint"], "copies"
    )
    representative_id = when(_is_linkable(), col("representative_id")).otherwise(
        col("doc_id")
    )
    return members.withColumn("representative_id", representative_id)


@staged_result
def _assign_blocks(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return `block`, `doc_id`, tile `weight`, `typical` (mean shingle frequency) and the `aloof` flag."""
    tokens = sets.selectExpr(
        "doc_id", "bigint(size(shingles)) as n_shingles", "explode(shingles) as shingle"
    )
    shingle_stats = tokens.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("doc_id").alias("block")
    )
    ranked = join_groups(
        tokens, shingle_stats.filter("holders > 1"), ["shingle"], "holders"
    )
    # With shingles ranked by descending frequency, the prefix starts at the minimum required overlap.
    doc_window = Window.partitionBy("doc_id")
    rank = row_number().over(doc_window.orderBy(desc("holders"), "block"))
    ranked = ranked.withColumns(
        {"place": rank, "all_holders": F.sum("holders").over(doc_window)}
    )
    overlap = F.max("place").cast("bigint")
    size = F.max("n_shingles")
    return (
        ranked.filter(_can_reach_threshold(col("place"), ratio))
        .groupBy("block", "doc_id")
        .agg(
            greatest(size, lit(_MIN_WEIGHT)).alias("weight"),
            (F.max("all_holders") / size).alias("typical"),
            (
                overlap * ratio.denominator < (2 * size - overlap) * ratio.numerator
            ).alias("aloof"),
        )
    )


def _find_spanning_edges(
    sets: DataFrame, ratio: Fraction, tile_shingles: int
) -> DataFrame:
    """Return (node, other) edges, about one per set, with the same connected components as all similar pairs.

    Each tile of a block is first searched together with the block's hub, its most typical set.
    Sets connected to the hub need not be compared again, which resolves a large near-duplicate cluster
    in one pass. Only the remaining sets are then compared with the other tiles of their block.
    """

    def find_tile_components(tile: pa.Table) -> pa.Table:
        ids, sizes, left_tree, right_tree = _build_tile_trees(tile)
        roots = ids[find_component_roots(left_tree, right_tree, len(ids), ratio)]
        hub = tile["hub"][0].as_py()
        with_hub = (
            np.ones(len(ids), bool)
            if hub is None
            else roots == roots[np.searchsorted(ids, hub)]
        )
        member_columns = (
            tile.select(["block", "doc_id", "aloof"]).sort_by("doc_id").to_pydict()
        )
        return pa.table(
            {
                **member_columns,
                "weight": np.maximum(sizes, _MIN_WEIGHT),
                "root": roots,
                "with_hub": with_hub,
            }
        )

    def search_tiles(seats: DataFrame) -> DataFrame:
        schema = "block bigint, doc_id bigint, aloof boolean, weight bigint, root bigint, with_hub boolean"
        return _load_tiles(seats, sets).applyInArrow(find_tile_components, schema)

    edges = stage(
        search_tiles(
            _assign_hub_tiles(
                _assign_blocks(sets, ratio), tile_shingles / _HUB_TILE_RATIO
            )
        )
    )
    if not edges.filter("not with_hub").isEmpty():
        members = stage(edges.drop("root").distinct())
        edges = edges.unionByName(
            search_tiles(_assign_tile_pairs(members, tile_shingles))
        )
    return edges.selectExpr("doc_id as node", "root as other")


def _assign_hub_tiles(members: DataFrame, capacity: float) -> DataFrame:
    """Assign each member to one tile of its block, and replicate the `hub` of a split block to all its tiles."""
    blocks = members.groupBy("block").agg(
        count("*").alias("size"),
        ceil(F.sum("weight") / capacity).alias("tiles"),
        F.max(struct("typical", "doc_id"))["doc_id"].alias("hub"),
        bool_and("aloof").alias("all_aloof"),
    )
    assigned_tiles = (
        "if(doc_id = hub, sequence(0, tiles - 1), array(pmod(xxhash64(doc_id), tiles)))"
    )
    return (
        join_groups(
            members, blocks.filter("size > 1 and not all_aloof"), ["block"], "size"
        )
        .selectExpr(
            "block",
            "doc_id",
            "aloof",
            "if(tiles > 1, hub, null) as hub",
            f"explode({assigned_tiles}) as tile",
        )
        .withColumn("partner", col("tile"))
    )


def _assign_tile_pairs(members: DataFrame, capacity: float) -> DataFrame:
    """Assign tile pairs so any two members of a block are compared, unless both are `with_hub` or both are `aloof`.

    These two flags form the bitmask `kind`. Each kind has its own tiles, which are paired with the tiles
    of every kind that shares no bit with it.
    """
    members = members.withColumn("kind", expr("int(with_hub) + 2 * int(aloof)"))
    tile_counts = array(
        *(
            ceil(F.sum(expr(f"if(kind = {kind}, weight, 0)")) / capacity)
            for kind in range(4)
        )
    )
    blocks = members.groupBy("block").agg(
        count("*").alias("size"), tile_counts.alias("tiles")
    )
    partner_kinds = (
        "filter(sequence(0, 3), other -> (other & kind) = 0 and tiles[other] > 0)"
    )
    return join_groups(
        members, blocks.filter("size > 1"), ["block"], "size"
    ).selectExpr(
        "block",
        "doc_id",
        "aloof",
        "bigint(null) as hub",
        "kind + 4 * pmod(xxhash64(doc_id), tiles[kind]) as tile",
        f"explode(flatten(transform({partner_kinds}, other -> sequence(other, 4 * tiles[other] - 1, 4)))) as partner",
    )


def _load_tiles(seats: DataFrame, sets: DataFrame) -> GroupedData:
    """Join the tile assignments (`seats`) to their shingle sets and group by tile pair."""
    seats = stage(seats)
    tile_sets = salted_join(
        seats, sets, ["doc_id"], estimate_hot_keys(seats, ["doc_id"])
    ).selectExpr(
        "block",
        "least(tile, partner) as low",
        "greatest(tile, partner) as high",
        "tile > partner as on_right",
        "hub",
        "doc_id",
        "aloof",
        "shingles",
    )
    return tile_sets.groupBy("block", "low", "high")


def _build_tile_trees(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, Node, Node]:
    """Return a tile pair's sorted ids, set sizes and one tree per tile. A single tile is paired with itself."""
    tile = tile.sort_by("doc_id")
    sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    on_right = tile["on_right"].to_pylist()
    leaves = build_leaves(sets)
    trees = [
        build_balanced_tree([leaf for leaf in leaves if on_right[leaf.member] == side])
        for side in set(on_right)
    ]
    return (
        tile["doc_id"].to_numpy(),
        np.array([len(shingle_set) for shingle_set in sets]),
        trees[0],
        trees[-1],
    )
