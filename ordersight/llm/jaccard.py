"""Exact Jaccard similarity join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

1. Sort shingles by ascending document frequency. Two sets can reach the threshold only if their *prefixes* in this
   order overlap. Shingles unique to one document cannot match, so most documents are pruned here.
2. Collapse documents with the same size and shared shingles into one *set*, since they overlap every other document
   equally. This covers exact duplicates and texts that differ only in unique shingles. Sets with the same size and
   shared prefix form a *group*.
3. Partition groups with overlapping prefixes into *cells* of bounded size. A *tile* pairs two cells that share a
   prefix shingle, or a cell with itself. Each pair of sets is compared in at most one tile.
4. Within each tile, filter group pairs by size and prefix, expand them to candidate set pairs and verify those. Tiles
   emit one row per linked set rather than per pair, and connected components merges the results across tiles.

No candidates are dropped to limit cost. An all-pairs comparison of ``m`` near-duplicate sets would need
``(m / cell_size) ** 2 / 2`` tiles, so a *cluster* (the ``clan`` column) with resolved internal links is first extracted
from each large family of near-duplicates. For each shingle, the largest cluster is then compared only with sets outside
it. When links are counted, a cluster is a proven clique (:mod:`ordersight.llm.cliques`). Otherwise it is a connected
component found by comparing each of the family's cells with its neighbours in a ring.

Group totals read their input twice, so inputs that required a shuffle are staged first. Otherwise each such step would
double the upstream query plan, along with the time and memory needed for planning.

Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersight.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    lengths_to_offsets,
    expand_ranges,
    mix64,
    mark_run_starts,
)
from ordersight.llm.cliques import find_clique_members
from ordersight.llm.components import connected_components
from ordersight.llm.counts import (
    CountLookup,
    KeySpace,
    assign_shard_keys,
    map_with_counts,
)
from ordersight.llm.frames import (
    hash_bucket,
    join_salted,
    row_key,
    with_salt,
    collect_salts,
    stage,
    stage_result,
    with_group_totals,
)
from ordersight.llm.text_arrays import hash_words

_PROFILE_SCHEMA = (
    "n_shingles long, set_key binary, group_key binary, shared binary, prefix array<long>, n_prefix long, "
    "n_leading long, prefix_count long, self_linked boolean"
)
_SHARED_SHINGLE_FIELDS = pa.struct(
    {
        "set_key": pa.binary(),
        "group_key": pa.binary(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "n_prefix": pa.int64(),
        "n_leading": pa.int64(),
        "prefix_count": pa.int64(),
        "self_linked": pa.bool_(),
    }
)
# Each set uses one slot of a cell's capacity, plus one more per this many shingles.
_SHINGLES_PER_PLACE = 1024
_COLUMNS_PER_PRODUCT = 2048
# Offsets of the cells that each cell is compared with in the ring pass.
_NEIGHBOUR_OFFSETS = (-1, 0, 1)
_CLUSTER_SCHEMA = "struct<n_sets: long, root: long>"


@dataclass(frozen=True)
class _JaccardThreshold:
    """Minimum Jaccard similarity, stored as the fraction ``top / bottom`` for integer arithmetic."""

    top: int
    bottom: int

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees a shared shingle with every matching set."""
        return size * (self.bottom - self.top) // self.bottom + 1

    def leading(self, size: np.ndarray) -> np.ndarray:
        """Return the shorter prefix length that suffices for matching sets of equal or greater size."""
        return size * (self.bottom - self.top) // (self.bottom + self.top) + 1

    def reached(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        return intersection * self.bottom >= union * self.top


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_column: str = "doc_id",
    count_links: bool = True,
    cell_size: int = 1024,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: its id, ``n_shingles``, ``component_id`` (the smallest id in its connected component,
    including its own) and ``n_links`` (the number of other rows it links to directly).

    Words are compared with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    texts and texts without words have no shingles or links. Texts are never truncated. Rows with duplicate ids are
    treated as separate documents, so duplicate rows link to each other. Rows with null ids participate in the join, but
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.

    Args:
        id_column: name of the id column, which may have any orderable type.
        count_links: whether to return ``n_links``; the components are the same either way. If false, the cost of a
            large, well-connected family of near-duplicates is linear in its size. If true, that holds only for members
            within about half the allowed distance of the family's consensus; the rest are compared with every member.
        cell_size: approximate maximum number of sets per side of a tile. Bounds memory without affecting the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or cell_size < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words and cell_size must be positive."
        )
    min_jaccard = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )

    def build_result() -> DataFrame:
        texts = docs.select(
            F.col(id_column).alias("id"), F.col("text").cast("string").alias("text")
        )
        profiles = stage(_build_profiles(texts, min_jaccard, shingle_words))
        candidate_docs = with_salt(profiles.where(F.isnotnull("set_key")), ["id"])
        sets = stage(_deduplicate_sets(candidate_docs))
        # A set cannot match another set if its prefix shingles occur only in its own documents.
        candidate_sets = with_salt(
            sets.where(F.col("prefix_count") > F.col("n_docs")), ["set_id"]
        )
        links = _find_links(candidate_sets, min_jaccard, cell_size, count_links)
        candidate_results = join_salted(
            candidate_docs.select("id", "set_key", "salt"),
            _build_set_results(sets, links),
            ["set_key"],
        )
        pruned_docs = profiles.where(F.isnull("set_key")).selectExpr(
            "id", "n_shingles", "0L AS n_links"
        )
        component_id = (
            F.when(F.col("n_links") > 0, F.col("component_id"))
            .otherwise(F.col("id"))
            .alias("component_id")
        )
        result = pruned_docs.unionByName(candidate_results, allowMissingColumns=True)
        return result.select(
            F.col("id").alias(id_column), "n_shingles", component_id, "n_links"
        )

    joined = stage_result(docs.sparkSession, build_result)
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest doc_id in each :func:`jaccard_join` component, preserving all columns.

    Null ids sort last, and ties are broken by row hash. Fully identical rows are always deduplicated, even if they
    contain no words. All other rows without words are kept.
    """
    rank = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", row_key().alias("row_key")
    )
    ranked = docs.select(rank.alias("rank"), F.struct("*").alias("row"))
    texts = ranked.select("rank", "row.text")
    components = jaccard_join(
        texts, threshold, shingle_words, id_column="rank", count_links=False
    )
    representative_keys = components.where(
        F.col("rank") == F.col("component_id")
    ).select("rank.row_key")
    distinct_rows = ranked.select("rank.row_key", "row").dropDuplicates(["row_key"])
    return distinct_rows.join(representative_keys, "row_key", "left_semi").select(
        "row.*"
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Lists:
    """Return each text's distinct shingle hashes in ascending order."""
    words = hash_words(texts)
    # Zero-pad each text so that a short text still produces one full shingle.
    starts = lengths_to_offsets(words.lengths + shingle_words - 1)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[expand_ranges(starts[:-1], words.lengths).values] = words.values
    rolling_hashes = padded[: starts[-1]].copy()
    for offset in range(1, shingle_words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]

    shingle_starts = expand_ranges(
        starts[:-1], np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    )
    shingles = Lists(
        mix64(rolling_hashes[shingle_starts.values]), shingle_starts.offsets
    )
    for doc_shingles in shingles:
        doc_shingles.sort()
    is_first = mark_run_starts(shingles.values)
    is_first[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first)


def _build_profiles(
    texts: DataFrame, min_jaccard: _JaccardThreshold, shingle_words: int
) -> DataFrame:
    """Compute each document's set size and, if its prefix has a shared shingle, its shared shingles in global order."""
    sharded_texts, n_bytes = assign_shard_keys(texts)
    # Count by the high bits of each hash. Collisions only inflate counts, and any consistent ordering is correct.
    key_space = KeySpace.of_corpus(min(n_bytes.bit_length() + 12, 63), texts, n_bytes)
    unused_bits = 64 - key_space.bits

    def extract_keys(batch: pa.RecordBatch) -> np.ndarray:
        return build_shingle_sets(batch["text"], shingle_words).values >> unused_bits

    def profile_batch(
        batch: pa.RecordBatch, lookup_counts: CountLookup
    ) -> pa.RecordBatch:
        sets = build_shingle_sets(batch["text"], shingle_words)
        counts = Lists(lookup_counts(sets.values >> unused_bits), sets.offsets)
        has_shared_prefix = (sets.lengths > 0) & (
            sets.sum(counts.values == 0) < min_jaccard.prefix(sets.lengths)
        )
        rows = zip(sets, counts, has_shared_prefix, strict=True)
        profiles = pa.array(
            [
                _profile_shared_shingles(*doc, min_jaccard) if is_candidate else None
                for *doc, is_candidate in rows
            ],
            _SHARED_SHINGLE_FIELDS,
        )
        names = ["id", "n_shingles", *_SHARED_SHINGLE_FIELDS.names]
        return pa.record_batch([batch["id"], sets.lengths, *profiles.flatten()], names)

    schema = StructType([texts.schema["id"], *StructType.fromDDL(_PROFILE_SCHEMA)])
    return map_with_counts(
        sharded_texts, extract_keys, key_space, profile_batch, schema, min_count=2
    )


def _profile_shared_shingles(
    shingles: np.ndarray, counts: np.ndarray, min_jaccard: _JaccardThreshold
) -> dict:
    """Build a document's join profile. Shingles unique to the document sort first, and only their count matters."""
    size = len(shingles)
    n_unshared = size - np.count_nonzero(counts)
    order = np.argsort(counts, kind="stable")[n_unshared:]
    shared = shingles[order].view(np.int64)
    prefix = shared[: min_jaccard.prefix(size) - n_unshared]
    return {
        "set_key": blake2b(np.append(shared, size), digest_size=16).digest(),
        "group_key": blake2b(np.append(prefix, size), digest_size=16).digest(),
        "shared": shared.tobytes(),
        "prefix": prefix,
        "n_prefix": len(prefix),
        "n_leading": max(min_jaccard.leading(size) - n_unshared, 0),
        "prefix_count": counts[order[len(prefix) - 1]],
        "self_linked": bool(min_jaccard.reached(len(shared), size + n_unshared)),
    }


def _deduplicate_sets(candidate_docs: DataFrame) -> DataFrame:
    """Return one row per distinct set. ``set_id`` is stable only after the result is staged."""
    first_values = [
        F.first(name).alias(name)
        for name in ["n_shingles", *_SHARED_SHINGLE_FIELDS.names[1:]]
    ]
    sets = candidate_docs.groupBy("set_key").agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("n_docs"),
        F.collect_set("salt").alias("id_salts"),
        *first_values,
    )
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _find_links(
    sets: DataFrame, min_jaccard: _JaccardThreshold, cell_size: int, count_links: bool
) -> DataFrame:
    """Find all links between sets or, if ``count_links`` is false, enough to produce the same components."""

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        by_tile = tiles.groupBy("low_cell", "high_cell")
        schema = "set_id long, parent long, n_partners long"
        return stage(
            by_tile.applyInArrow(lambda tile: _join_tile(tile, min_jaccard), schema)
        )

    unclustered_sets = sets.withColumn("clan", F.lit(None).cast(_CLUSTER_SCHEMA))
    groups = stage(_assign_groups_to_cells(unclustered_sets, cell_size))
    skewed_groups = groups.where(F.col("n_cells") > len(_NEIGHBOUR_OFFSETS))
    if skewed_groups.isEmpty():
        return verify_tiles(_tiles(unclustered_sets, _with_candidate_cells(groups)))
    if count_links:
        resolved_links = stage(
            _find_clique_links(sets, skewed_groups, min_jaccard, cell_size)
        )
        clusters = resolved_links.select("set_id", "clan")
    else:
        resolved_links = verify_tiles(
            _tiles(
                unclustered_sets,
                skewed_groups,
                F.array(
                    *[_cell_id(F.col("lane") + offset) for offset in _NEIGHBOUR_OFFSETS]
                ),
            )
        )
        clusters = _find_connected_clusters(sets, resolved_links, cell_size)
    cluster_group_key = F.concat(
        "group_key", F.col("clan.root").cast("string").cast("binary")
    )
    sets = stage(
        sets.join(clusters, "set_id", "left").withColumn(
            "group_key", F.coalesce(cluster_group_key, "group_key")
        )
    )
    return resolved_links.drop("clan").union(
        verify_tiles(
            _tiles(
                sets,
                _with_candidate_cells(stage(_assign_groups_to_cells(sets, cell_size))),
            )
        )
    )


def _find_clique_links(
    sets: DataFrame, groups: DataFrame, min_jaccard: _JaccardThreshold, cell_size: int
) -> DataFrame:
    """Return the links within each anchor's large clique, in the tile output schema plus a ``clan`` column."""
    anchors = groups.select("group_key", "anchor", F.col("set_salts").alias("salts"))
    anchored_sets = join_salted(sets, anchors, ["group_key"]).select(
        "anchor", "set_id", "n_docs", "n_shingles", "shared"
    )
    members = stage(
        find_clique_members(anchored_sets, "anchor", min_jaccard.reached).select(
            "anchor", "set_id", "n_docs"
        )
    )
    cluster = (
        F.struct(F.count("*"), F.min("set_id")).cast(_CLUSTER_SCHEMA).alias("clan")
    )
    cliques = with_group_totals(
        members,
        "anchor",
        cluster,
        F.sum("n_docs").alias("all_docs"),
        spread_by=["set_id"],
    )
    large_cliques = cliques.where(F.col("clan.n_sets") > cell_size)
    return large_cliques.selectExpr(
        "set_id", "clan.root AS parent", "all_docs - n_docs AS n_partners", "clan"
    )


def _find_connected_clusters(
    sets: DataFrame, links: DataFrame, cell_size: int
) -> DataFrame:
    """Return the cluster (``clan``) of each set whose component in ``links`` has more than ``cell_size`` sets."""
    set_roots = sets.join(_find_component_roots(links), "set_id", "left").select(
        "set_id", F.coalesce("root", "set_id").alias("root")
    )
    component_sizes = with_group_totals(
        stage(set_roots), "root", F.count("*").alias("n"), spread_by=["set_id"]
    )
    return component_sizes.where(F.col("n") > cell_size).select(
        "set_id", F.struct("n", "root").cast(_CLUSTER_SCHEMA).alias("clan")
    )


def _assign_groups_to_cells(sets: DataFrame, cell_size: int) -> DataFrame:
    """Return candidate groups with their cell assignments and the prefix shingles that can produce a match.

    A group's ``anchor`` is the smallest key hash among the groups its prefix overlaps, so near-duplicates usually share
    an anchor; each cluster has its own. An anchor's sets are distributed over ``n_cells`` cells, and a group's sets
    over ``n_lanes`` of those. A posting is ``inside`` if its group belongs to the largest cluster with that shingle.
    """
    groups = sets.groupBy("group_key").agg(
        F.count("*").alias("n_members"),
        (
            F.sum(F.col("n_shingles") + _SHINGLES_PER_PLACE)
            / (_SHINGLES_PER_PLACE * cell_size)
        ).alias("load"),
        F.first("prefix").alias("prefix"),
        F.first("n_leading").alias("n_leading"),
        F.first("clan").alias("clan"),
        collect_salts(),
    )
    groups = stage(groups)
    postings = groups.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).select(
        "group_key",
        "n_members",
        "clan",
        "shingle",
        (F.col("place") < F.col("n_leading")).alias("leading"),
    )
    candidate_postings = with_group_totals(
        postings,
        "shingle",
        F.min(F.xxhash64("group_key")).alias("anchor"),
        F.max("clan").alias("largest_clan"),
        ((F.sum("n_members") > 1) & F.max("leading")).alias("useful"),
        spread_by=["group_key"],
    ).where("useful")
    in_largest_cluster = F.coalesce(
        F.col("clan") == F.col("largest_clan"), F.lit(False)
    ).alias("inside")
    anchored_groups = candidate_postings.groupBy("group_key").agg(
        F.min(F.coalesce("clan.root", "anchor")).alias("anchor"),
        F.collect_list(F.struct("shingle", "leading", in_largest_cluster)).alias(
            "postings"
        ),
    )
    group_loads = anchored_groups.join(
        groups.select("group_key", "load", "salts"), "group_key"
    )
    group_loads = stage(
        group_loads.withColumn("n_lanes", F.ceil("load")).withColumnRenamed(
            "salts", "set_salts"
        )
    )
    return with_group_totals(
        group_loads,
        "anchor",
        F.ceil(F.sum("load")).alias("n_cells"),
        spread_by=["group_key"],
    )


def _cell_id(lane: Column) -> Column:
    return F.xxhash64(
        "anchor", F.pmod(hash_bucket(F.col("n_cells"), "group_key") + lane, "n_cells")
    )


def _with_candidate_cells(groups: DataFrame) -> DataFrame:
    """Add ``met_cells``, the cells that each group must be compared with.

    Two postings of a shingle are compared if at least one is ``leading`` and at least one is not ``inside``.
    """
    lanes = groups.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    )
    postings = with_group_totals(
        lanes.select(
            "group_key", _cell_id(F.col("lane")).alias("cell"), F.inline("postings")
        ),
        "shingle",
        F.expr("collect_set(cell) FILTER (WHERE NOT inside) AS outer_cells"),
        F.expr(
            "collect_set(cell) FILTER (WHERE NOT inside AND leading) AS outer_leading"
        ),
        F.expr("collect_set(cell) FILTER (WHERE inside) AS inner_cells"),
        F.expr("collect_set(cell) FILTER (WHERE inside AND leading) AS inner_leading"),
        spread_by=["group_key", "cell"],
    )
    outer_expr = "if(leading, outer_cells, outer_leading)"
    inner_expr = "if(leading, inner_cells, inner_leading)"
    candidate_cells = postings.selectExpr(
        "group_key",
        f"explode(if(inside, {outer_expr}, concat({outer_expr}, {inner_expr}))) AS cell",
    )
    return groups.join(
        candidate_cells.groupBy("group_key").agg(
            F.collect_set("cell").alias("met_cells")
        ),
        "group_key",
    )


def _tiles(
    sets: DataFrame, groups: DataFrame, met_cells: Column | str = "met_cells"
) -> DataFrame:
    """Replicate each set to the tiles ``(low_cell, high_cell)`` that pair its cell with one of its ``met_cells``."""
    members = join_salted(
        sets, groups.withColumnRenamed("set_salts", "salts"), ["group_key"]
    )
    members = members.withColumn(
        "lane", hash_bucket(F.col("n_lanes"), "set_key")
    ).select(
        _cell_id(F.col("lane")).alias("cell"),
        F.explode(met_cells).alias("other_cell"),
        F.coalesce("clan.root", "set_id").alias("kin"),
        *(
            "set_id",
            "group_key",
            "n_docs",
            "n_shingles",
            "n_prefix",
            "n_leading",
            "shared",
        ),
    )
    tile_columns = {
        "low_cell": F.least("cell", "other_cell"),
        "high_cell": F.greatest("cell", "other_cell"),
    }
    return members.withColumns(tile_columns).drop("other_cell")


def _join_tile(tile: pa.Table, min_jaccard: _JaccardThreshold) -> pa.Table:
    """Return each linked set's matching document count and its component's smallest set id, within one tile."""
    sets = tile.sort_by("set_id")
    cell_ids = sets["cell"].to_numpy()
    sizes = sets["n_shingles"].to_numpy()
    shared = [
        np.frombuffer(shingles, np.int64) for shingles in sets["shared"].to_pylist()
    ]
    sides = [
        np.flatnonzero(cell_ids == sets[side][0].as_py())
        for side in ("low_cell", "high_cell")
    ]
    adjacency = np.zeros((len(sets), len(sets)), bool)

    if (
        all(map(len, sides))
        and (
            candidates := _find_candidate_pairs(sets, shared, *sides, min_jaccard)
        ).any()
    ):
        row_mask = candidates.any(1)
        column_mask = candidates.any(0)
        left = sides[0][row_mask]
        right = sides[1][column_mask]
        intersection_sizes = _compute_intersection_sizes(
            Lists.of([shared[i] for i in left]), Lists.of([shared[i] for i in right])
        )
        meets_threshold = min_jaccard.reached(
            intersection_sizes, sizes[left, None] + sizes[right] - intersection_sizes
        )
        adjacency[np.ix_(left, right)] = (
            candidates[row_mask][:, column_mask] & meets_threshold
        )
        adjacency |= adjacency.T

    set_ids = sets["set_id"].to_numpy()
    n_matches = adjacency @ sets["n_docs"].to_numpy()
    result = pa.table(
        {
            "set_id": set_ids,
            "parent": set_ids[_label_components(adjacency)],
            "n_partners": n_matches,
        }
    )
    return result.filter(n_matches > 0)


def _find_candidate_pairs(
    sets: pa.Table,
    shared: list[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    min_jaccard: _JaccardThreshold,
) -> np.ndarray:
    """Filter group pairs by size and prefix, and return a ``left`` by ``right`` mask of set pairs still to verify."""
    sizes, n_prefix, n_leading, cluster_ids = (
        sets[name].to_numpy() for name in ("n_shingles", "n_prefix", "n_leading", "kin")
    )
    group_ids = pd.factorize(sets["group_key"].to_numpy())[0]

    def passes_filters(smaller: np.ndarray, larger: np.ndarray) -> np.ndarray:
        short_prefixes = Lists.of([shared[i][: n_leading[i]] for i in smaller])
        prefixes = Lists.of([shared[i][: n_prefix[i]] for i in larger])
        passes_size_filter = (
            sizes[smaller, None] <= sizes[larger]
        ) & min_jaccard.reached(sizes[smaller, None], sizes[larger])
        return passes_size_filter & (
            _compute_intersection_sizes(short_prefixes, prefixes) > 0
        )

    _, left_first, left_inverse = np.unique(
        group_ids[left], return_index=True, return_inverse=True
    )
    _, right_first, right_inverse = np.unique(
        group_ids[right], return_index=True, return_inverse=True
    )
    group_pairs = (
        passes_filters(left[left_first], right[right_first])
        | passes_filters(right[right_first], left[left_first]).T
    )
    return group_pairs[left_inverse][:, right_inverse] & (
        cluster_ids[left, None] != cluster_ids[right]
    )


def _compute_intersection_sizes(left: Lists, right: Lists) -> np.ndarray:
    """Compute pairwise intersection sizes between left and right sets by multiplying incidence matrices."""
    codes, uniques = pd.factorize(np.concatenate([left.values, right.values]))
    codes = codes[: len(left.values)], codes[len(left.values) :]
    on_both_sides = np.logical_and(
        *(np.bincount(side, minlength=len(uniques)) for side in codes)
    )
    code_to_column = np.where(on_both_sides, np.cumsum(on_both_sides) - 1, -1)
    n_columns = int(on_both_sides.sum())
    entries = [
        (len(sets), sets.owners, code_to_column[side])
        for sets, side in zip((left, right), codes, strict=True)
    ]

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, n_columns - start)
        matrices = []
        for n_rows, rows, columns in entries:
            in_block = (columns >= start) & (columns < start + width)
            matrices.append(np.zeros((n_rows, width), np.float32))
            matrices[-1][rows[in_block], columns[in_block] - start] = 1
        intersection_sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return intersection_sizes


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(0) & unvisited)
    return labels


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root set to its ``root``, the smallest set id in its connected component."""
    edges = links.where(F.col("parent") < F.col("set_id")).select(
        F.col("set_id").alias("node"), "parent"
    )
    return connected_components(edges).toDF("set_id", "root")


def _build_set_results(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the component id and link count for each distinct set, with the ``salts`` of its documents."""
    match_counts = links.groupBy("set_id").agg(F.sum("n_partners").alias("n_partners"))
    sets_with_roots = (
        sets.join(_find_component_roots(links), "set_id", "left")
        .join(match_counts, "set_id", "left")
        .select(
            *("set_key", "first_id", "id_salts", "n_shingles"),
            F.coalesce("root", "set_id").alias("root"),
            F.expr("coalesce(n_partners, 0) + if(self_linked, n_docs - 1, 0)").alias(
                "n_links"
            ),
        )
    )
    labelled_sets = with_group_totals(
        stage(sets_with_roots),
        "root",
        F.min("first_id").alias("component_id"),
        spread_by=["set_key"],
    )
    return labelled_sets.select(
        "set_key",
        "n_shingles",
        "component_id",
        "n_links",
        F.col("id_salts").alias("salts"),
    )
