"""SimHash near-duplicate detection using a range join on a segment-popcount embedding.

Each fingerprint is split into 32 segments, whose popcounts are the coordinates of a point. Flipping
one bit moves the point by one, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints.

One grid over 32 dimensions would give each cell far too many neighbours to search. The range join
uses several grids instead, each over half of the dimensions, chosen so that two points within the
threshold share a cell in at least one (Pagh, "Locality-sensitive hashing without false negatives",
2016). Within a cell, pairs are filtered by Manhattan distance, then verified by Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import row_key, make_text_udf, with_row_key
from tripmart.operators.graphs import connected_components
from tripmart.operators.joins import lookup
from tripmart.operators.ordering import first_per_group
from tripmart.session import materialize

# Narrow segments preserve most of a fingerprint's information: about one random pair in six million
# collides in a given grid, compared with one in 30,000 for four-bit segments.
SEGMENT_BITS = 2
SHINGLE_SEED = 42
_SEGMENT_MASK = (1 << SEGMENT_BITS) - 1
_SEGMENT_SHIFTS = range(0, 64, SEGMENT_BITS)
_SHINGLES_PER_BATCH = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum id in the connected component, or null if all its ids are null.
    Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows are preserved,
    and other columns are ignored. For ``tile_size``, see :func:`find_near_duplicate_edges`.
    """
    doc_fingerprints, groups = _compute_components(
        docs, shingle_words, max_distance, tile_size
    )
    min_ids = groups.groupBy("component").agg(
        F.min("first.key.doc_id").alias("component_id")
    )
    labels = lookup(groups.drop("first"), materialize(min_ids), ["component"])
    return lookup(
        doc_fingerprints, materialize(labels), ["fingerprint"], "left"
    ).select(
        "key.doc_id",
        "fingerprint",
        F.coalesce("component_id", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the minimum id is kept, with nulls last. Exact duplicates are also deduplicated.
    """
    doc_fingerprints, groups = _compute_components(
        docs, shingle_words, max_distance, tile_size
    )
    singletons = lookup(
        doc_fingerprints, groups.select("fingerprint"), ["fingerprint"], "left_anti"
    )
    representatives = groups.groupBy("component").agg(
        F.min("first")["key"].alias("key")
    )
    retained_keys = singletons.select("key").unionByName(representatives.select("key"))
    # Deduplication by key and the join share a single shuffle of the texts.
    deduped = first_per_group(
        with_row_key(docs), ["key"], [F.xxhash64(F.to_json("doc"))]
    )
    return deduped.join(retained_keys.hint("merge"), "key", "left_semi").select("doc.*")


def hash_shingles(text: str, shingle_words: int) -> np.ndarray:
    """Return the XXH64 of each ASCII-lowercased shingle. Too-short texts form a single shingle."""
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the hashes from :func:`hash_shingles`.
    """
    hashes = hash_shingles(text, shingle_words)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def embed_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Replace each segment of the unsigned fingerprints with its unary-encoded popcount.

    The Manhattan distance between two points equals the Hamming distance of their unary encodings.
    """
    points = np.zeros_like(fingerprints)
    for shift in _SEGMENT_SHIFTS:
        counts = np.bitwise_count(fingerprints >> shift & _SEGMENT_MASK).astype(
            np.uint64
        )
        points |= (1 << counts) - 1 << shift
    return points


def build_grid_masks(max_distance: int) -> list[int]:
    """Build grid masks such that any set of ``max_distance`` dimensions is excluded by some grid.

    Grids and dimensions are indexed by non-zero vectors of ``max_distance + 1`` bits, and a grid
    excludes the dimensions orthogonal to it. Any ``max_distance`` such vectors have a common
    non-zero orthogonal vector.
    """
    n_grids = 2 ** (max_distance + 1) - 1
    vectors = {shift: 11 * i % n_grids + 1 for i, shift in enumerate(_SEGMENT_SHIFTS)}
    return [
        sum(
            _SEGMENT_MASK << shift
            for shift in _SEGMENT_SHIFTS
            if (vectors[shift] & grid).bit_count() % 2
        )
        for grid in range(1, n_grids + 1)
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return (src, dst) edges spanning each near-duplicate component of distinct fingerprints.

    To handle skew, a cell with more than ``tile_size`` points is split into tiles of about that
    size, and each pair of tiles is compared in its own group. Tasks emit a spanning forest of their
    matches rather than every matching pair.
    """

    def embed_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            embed_fingerprints(values.to_numpy().view(np.uint64)).view(np.int64)
        )

    point = F.arrow_udf(embed_batch, "long")("fingerprint").alias("point")
    masks = np.array(build_grid_masks(max_distance), np.uint64).view(np.int64).tolist()
    cell_assignments = (
        materialize(fingerprints.select("fingerprint", point))
        .withColumn(
            "mask", F.explode(F.array(*[F.lit(mask).cast("long") for mask in masks]))
        )
        .selectExpr("xxhash64(mask, point & mask) AS cell", "fingerprint")
    )
    n_tiles = F.ceil(F.count("*") / tile_size).alias("tiles")
    skewed_cells = materialize(
        cell_assignments.groupBy("cell").agg(n_tiles).filter("tiles > 1")
    )
    return (
        lookup(cell_assignments, skewed_cells, ["cell"], "left")
        .fillna({"tiles": 1})
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "tiles"))
        .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
        .groupBy("cell", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .select("members")
        .mapInArrow(
            partial(_range_join_cells, max_distance=max_distance), "src long, dst long"
        )
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return (key, fingerprint) per row, and (fingerprint, first, component) for non-singletons."""
    simhash_udf = make_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    doc_fingerprints = materialize(
        docs.select(row_key().alias("key"), simhash_udf("text").alias("fingerprint"))
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id").alias("nameless"), "key")).alias(
        "first"
    )
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            min_key, F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance, tile_size)
    )
    groups = (
        lookup(
            distinct,
            components.toDF("fingerprint", "component"),
            ["fingerprint"],
            "left",
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    return doc_fingerprints, materialize(groups)


def _range_join_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Range-join the points in each cell using a sweep line over their coordinate sums."""
    for batch in batches:
        cells = batch["members"]
        nodes, node_ids = np.unique(cells.flatten().to_numpy(), return_inverse=True)
        bits = nodes.view(np.uint64)
        # Offset each cell on the sweep line so that no search range crosses into the next cell.
        positions = (
            cells.value_parent_indices().to_numpy() * 256
            + np.bitwise_count(bits)[node_ids]
        )
        order = np.argsort(positions)
        positions = positions[order]
        node_ids = node_ids[order]
        points = embed_fingerprints(bits)
        range_ends = np.searchsorted(positions, positions + max_distance, side="right")

        roots = np.arange(len(nodes))
        left = np.arange(len(positions))
        offset = 1
        while len(left := left[left + offset < range_ends[left]]):
            src, dst = node_ids[left], node_ids[left + offset]
            in_range = np.bitwise_count(points[src] ^ points[dst]) <= max_distance
            src, dst = src[in_range], dst[in_range]
            is_match = np.bitwise_count(bits[src] ^ bits[dst]) <= max_distance
            roots = _union_components(roots, src[is_match], dst[is_match])
            offset += 1
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"src": nodes[has_parent], "dst": nodes[roots[has_parent]]}
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components of each node pair using union-find with full path compression."""
    while (roots[src] != roots[dst]).any():
        lower, higher = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
