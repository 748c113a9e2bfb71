"""Link documents by Jaccard similarity of their word n-grams and cluster them into classes.

Exact duplicates are merged first. A chosen-path search then groups the distinct texts into
candidate *neighbourhoods*, within which exact Jaccard similarity is computed in bounded-size tiles.
The *core* of a large neighbourhood holds texts so close to its centroid that they are provably
linked to each other, so those links are counted without pairwise comparison. There are no false
positives, and no step materializes all pairs of a group as rows.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from sliceload.llm.batches import (
    Columns,
    select_id_and_text,
    as_id_column,
    map_batches,
    map_groups,
    map_texts,
    pack_rows,
    as_text_column,
)
from sliceload.llm.chosen_paths import ChosenPaths, sketches
from sliceload.llm.components import connected_components, find_local_roots
from sliceload.llm.lookup import build_bloom_filter, probe_bloom_filter
from sliceload.llm.words import TokenizedTexts
from sliceload.operators.skew import salted_join
from sliceload.storage import materialize

SHINGLE_WORDS = 5

# Approximate tile size limits, in texts and in shingles; whichever is reached first applies.
TILE_TEXTS = 768
TILE_SHINGLES = 600_000

_MATRIX_CELLS = 4_000_000
_DIGEST = ["digest_a", "digest_b"]
_SET = ("set_id", "first_id", "digest_a")


def jaccard_classes(
    docs: DataFrame,
    search: ChosenPaths = ChosenPaths(),
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least
    ``search.threshold``. Tokenization splits on whitespace and is case-sensitive. A class is a
    connected component of linked rows, identified by its minimum id, and ``n_links`` is the number
    of other rows directly linked to a row.

    A text shorter than a shingle is treated as one shingle, so it only links to texts with the same
    words; null, empty and blank texts form one class. Long texts are not truncated. Duplicate rows
    are linked like any other exact duplicates. Ids may be duplicated or null, and a class with only
    null ids has a null ``class_id``. Other columns are ignored, and empty input gives empty output.
    """
    texts = _with_digests(docs, id_col, text_col)
    classes = _cluster_texts(texts, search, shingle_words).where("n_links > 0")
    return salted_join(texts.drop("text"), classes, _DIGEST, "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPaths = ChosenPaths(),
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``jaccard_classes`` class, with all its columns unchanged.

    The row with the minimum id is kept, nulls last. Ties are broken by a hash of the text; among
    rows with the same id and text, the choice is arbitrary.
    """
    classes = _cluster_texts(
        _with_digests(docs, id_col, text_col), search, shingle_words
    )
    dedup_window = Window.partitionBy(*_DIGEST).orderBy(asc_nulls_last("doc_id"))
    return (
        pack_rows(
            docs,
            doc_id=as_id_column(id_col),
            **_digest_columns(as_text_column(text_col)),
        )
        .withColumn("place", row_number().over(dedup_window))
        .where("place = 1")
        .join(classes.where("NOT leads"), _DIGEST, "left_anti")
        .select("row.*")
    )


def _digest_columns(text: Column) -> dict[str, Column]:
    """Return two 64-bit hash columns that together form a 128-bit digest of the text."""
    return {name: xxhash64(lit(name), text) for name in _DIGEST}


def _with_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return select_id_and_text(docs, id_col, text_col).withColumns(
        _digest_columns(col("text"))
    )


def _cluster_texts(
    texts: DataFrame, search: ChosenPaths, shingle_words: int
) -> DataFrame:
    """Return the digest, ``class_id``, ``n_links`` and ``leads`` flag of each distinct text.

    ``leads`` is true for the representative of each class.
    """
    sets = materialize(_sketch_distinct_texts(texts, shingle_words))
    neighbourhoods = connected_components(search.candidate_edges(sets))
    members = materialize(
        neighbourhoods.toDF("set_id", "neighbourhood").join(
            sets.drop("sketch"), "set_id"
        )
    )
    shingles = _compute_member_shingles(members, texts, shingle_words)
    links = materialize(_find_links(members, shingles, search.threshold))

    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    link_counts = links.groupBy(*_SET).agg(F.sum("n_links").alias("others"))
    linked = materialize(link_counts.join(components, "set_id"))
    sort_key = "struct(isnull(first_id), first_id, digest_a, set_id)"
    leaders = linked.groupBy("component").agg(expr(f"min({sort_key}) AS leader"))
    labeled = salted_join(
        linked.select("set_id", "component", "others"), leaders, ["component"]
    )
    return sets.join(labeled, "set_id", "left").selectExpr(
        *_DIGEST,
        "coalesce(leader.first_id, first_id) AS class_id",
        "copies - 1 + coalesce(others, 0) AS n_links",
        "coalesce(leader.set_id = set_id, true) AS leads",
    )


def _sketch_distinct_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute sketches map-side, then deduplicate by digest, to avoid shuffling the raw text."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, bounds = TokenizedTexts(batch["text"]).shingles(shingle_words)
        keys = {name: batch[name] for name in ("doc_id", *_DIGEST)}
        return keys | {
            "n_shingles": np.diff(bounds),
            "sketch": sketches(shingles, bounds),
        }

    schema = "doc_id long, digest_a long, digest_b long, n_shingles long, sketch array<smallint>"
    return (
        map_texts(texts, sketch_batch, schema)
        .groupBy(*_DIGEST)
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("n_shingles").alias("n_shingles"),
            first("sketch").alias("sketch"),
        )
        .sortWithinPartitions(*_DIGEST)
        .withColumn("set_id", monotonically_increasing_id())
    )


def _compute_member_shingles(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the distinct shingles of each member's text, keyed by digest.

    A Bloom filter drops most non-member texts before the shuffle.
    """
    bloom = build_bloom_filter(members.select(xxhash64("digest_a", "first_id")))

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        batch = batch.take(
            probe_bloom_filter(bloom.value, batch["row_hash"].to_numpy())
        )
        shingles, bounds = TokenizedTexts(batch["text"]).shingles(shingle_words)
        distinct = [
            np.unique(shingles[start:end]).tobytes() for start, end in pairwise(bounds)
        ]
        return {name: batch[name] for name in _DIGEST} | {"shingles": distinct}

    hashed = texts.withColumn("row_hash", xxhash64("digest_a", "doc_id"))
    schema = "digest_a long, digest_b long, shingles binary"
    return map_texts(hashed, shingle_batch, schema).dropDuplicates(_DIGEST)


def _find_links(members: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Return partial ``n_links`` counts per text, each with a ``root`` text in its component."""
    tiled = materialize(
        _assign_tiles(members.withColumn("in_core", lit(False))).join(shingles, _DIGEST)
    )
    multi_tile = tiled.where("n_partners > 1")
    if multi_tile.isEmpty():
        return _compare_tile_pairs(tiled, threshold)
    multi_tile = materialize(_flag_core_members(multi_tile, threshold))
    tiled = tiled.where("n_partners = 1").unionByName(_assign_tiles(multi_tile))
    core_members = multi_tile.where("in_core").select("neighbourhood", *_SET, "copies")
    core_stats = core_members.groupBy("neighbourhood").agg(
        F.sum("copies").alias("total"), F.min("set_id").alias("root")
    )
    core_links = salted_join(core_members, core_stats, ["neighbourhood"])
    core_links = core_links.selectExpr(*_SET, "total - copies AS n_links", "root")
    return _compare_tile_pairs(tiled, threshold).unionByName(core_links)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each text a ``tile``, to be compared with the first ``n_partners`` tiles.

    Core tiles are numbered last and are not compared with each other.
    """

    def count_tiles(condition: str) -> Column:
        n_texts = f"count_if({condition})"
        n_shingles = f"sum(IF({condition}, n_shingles, 0))"
        tiles_needed = (
            f"greatest({n_texts} / {TILE_TEXTS}, {n_shingles} / {TILE_SHINGLES})"
        )
        return expr(f"least(ceil({tiles_needed}), {n_texts})")

    tile_counts = members.groupBy("neighbourhood").agg(
        count_tiles("in_core").alias("n_core"),
        count_tiles("NOT in_core").alias("n_other"),
    )
    tile_columns = {
        "tile": expr(
            "IF(in_core, n_other + pmod(digest_b, n_core), pmod(digest_b, n_other))"
        ),
        "n_partners": expr("n_other + IF(in_core, 0, n_core)"),
    }
    with_counts = salted_join(members, tile_counts, ["neighbourhood"])
    return with_counts.withColumns(tile_columns).drop("n_core", "n_other")


def _flag_core_members(tiled: DataFrame, threshold: float) -> DataFrame:
    """Set ``in_core`` for texts close enough to their neighbourhood's centroid.

    The centroid is the set of shingles that occur in a majority of the first tile's texts.

    Sets x and y are linked if their intersection is at least ``threshold / (1 + threshold)`` of
    ``|x| + |y|``. A lower bound on the intersection is the sum of their overlaps with the centroid,
    minus the centroid's size. The resulting inequality separates into one condition on x and one on
    y, and the core consists of the sets that satisfy their condition.
    """

    def compute_centroids(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        sets = _decode_shingle_sets(batch["shingles"])
        centroids = []
        for start, end in pairwise(bounds):
            shingles, doc_freq = np.unique(
                np.concatenate(sets[start:end]), return_counts=True
            )
            centroids.append(shingles[2 * doc_freq > end - start].tobytes())
        return {
            "neighbourhood": batch["neighbourhood"].take(bounds[:-1]),
            "centre": centroids,
        }

    def flag_batch(batch: pa.RecordBatch) -> Columns:
        in_core = []
        for shingles, centroid in zip(
            _decode_shingle_sets(batch["shingles"]),
            _decode_shingle_sets(batch["centre"]),
            strict=True,
        ):
            min_overlap = 2 * len(
                np.intersect1d(shingles, centroid, assume_unique=True)
            ) - len(centroid)
            in_core.append(min_overlap / (2 * len(shingles) - min_overlap) >= threshold)
        return {name: batch[name] for name in batch.schema.names} | {"in_core": in_core}

    keys = ["neighbourhood"]
    first_tiles = tiled.where("tile = 0").select(*keys, "shingles")
    centroids_df = map_groups(
        first_tiles, keys, compute_centroids, "neighbourhood long, centre binary"
    )
    schema = tiled.schema.toNullable().toDDL()
    return map_batches(
        salted_join(tiled, centroids_df, keys, "left"), partial(map, flag_batch), schema
    )


def _compare_tile_pairs(tiled: DataFrame, threshold: float) -> DataFrame:
    """Return ``n_links`` and a connected ``root`` for each linked text in each pair of tiles."""

    def compare_tiles(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        ids, tiles, copies = (
            batch[name].to_numpy() for name in ("set_id", "tile", "copies")
        )
        is_cross_tile = batch["low_tile"].to_numpy() != batch["high_tile"].to_numpy()
        sets = _decode_shingle_sets(batch["shingles"])
        n_links, roots = np.zeros_like(ids), ids.copy()
        for start, end in pairwise(bounds):
            adjacency = _similarities(sets[start:end]) >= threshold
            np.fill_diagonal(adjacency, False)
            if is_cross_tile[start]:
                adjacency &= tiles[start:end, None] != tiles[start:end]
            n_links[start:end] = adjacency @ copies[start:end]
            roots[start:end] = ids[start + _find_adjacency_roots(adjacency)]
        linked_rows = np.flatnonzero(n_links)
        keys = {name: batch[name].take(linked_rows) for name in _SET}
        return keys | {"n_links": n_links[linked_rows], "root": roots[linked_rows]}

    partner_tiles = expr(
        "explode(IF(n_partners > 0, sequence(0, n_partners - 1), NULL))"
    )
    tile_pairs = tiled.withColumn("other", partner_tiles).select(
        "neighbourhood",
        least("tile", "other").alias("low_tile"),
        greatest("tile", "other").alias("high_tile"),
        *("tile", *_SET, "copies", "shingles"),
    )
    schema = "set_id long, first_id long, digest_a long, n_links long, root long"
    keys = ["neighbourhood", "low_tile", "high_tile"]
    return map_groups(tile_pairs, keys, compare_tiles, schema, order_by=["set_id"])


def _decode_shingle_sets(shingles: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer() or b"", np.uint64) for value in shingles]


def _similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the Jaccard similarity of each pair of different sets from their incidence matrix."""
    sizes = np.array([len(values) for values in sets])
    _, column, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    row = np.repeat(np.arange(len(sets)), sizes)[is_shared[column]]
    column = (np.cumsum(is_shared) - 1)[column[is_shared[column]]]
    intersections = np.zeros((len(sets), len(sets)))
    n_shared = np.count_nonzero(is_shared)
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, n_shared, chunk_size):
        in_chunk = (column >= start) & (column < start + chunk_size)
        incidence = np.zeros((len(sets), min(chunk_size, n_shared - start)), np.float32)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _find_adjacency_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    nodes = np.arange(len(adjacency))
    parents = (adjacency | (nodes[:, None] == nodes)).argmax(axis=1)
    left, right = np.nonzero(adjacency & (parents[:, None] != parents))
    if not len(left):
        return parents
    return find_local_roots(
        np.concatenate([nodes, left]), np.concatenate([parents, right])
    )[1]
