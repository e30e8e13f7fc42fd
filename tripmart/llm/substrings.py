"""Exact substring deduplication with a count-min sketch prefilter.

Documents are hash-partitioned into blocks of a few megabytes, and three passes reuse that shuffle:

1. Each block builds a sketch of its sliding word windows. The merged count-min sketch must grow
   with the corpus, so it is sharded by hash and never broadcast: a block sends each shard the
   sparse form of its own sketch, four bytes per entry, and receives one bit per entry indicating
   whether the merged estimate is at least two. The sketch never underestimates, so there are no
   false negatives.
2. Only these candidate windows are grouped by content, keyed by a 128-bit BLAKE2 digest. This
   eliminates the sketch's false positives.
3. Words covered by the confirmed duplicate windows are removed.

A block sends each distinct window only once, which limits skew: even a passage that makes up a
third of the corpus adds at most one entry per block to its shard.
"""

import math
import re
from functools import partial
from hashlib import blake2b
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import null_to_empty
from tripmart.session import shuffle_partitions

# Counters per entry in each row of the sketch. With three rows, the false positive rate is 1%.
COUNTERS_PER_ENTRY = 4
# Odd multipliers: one for each row of the sketch, and the base of the rolling hash.
_ROW_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)
_HASH_BASE = 0x9E3779B97F4A7C15
_DIGEST_DTYPE = np.dtype("V16")
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that occurs more than once.

    All occurrences are removed, including repeats within a document. Each input row yields its
    ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed`` word index
    ranges (zero-based, end-exclusive). Retained words keep their trailing whitespace.

    Null text is treated as empty. Null and duplicate ids pass through, and duplicate rows count as
    repeats of each other. Other columns are ignored. A task holds about ``block_bytes`` of text at
    a time, or one document if that is larger; the setting does not affect results.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts, total_bytes = _prepare_docs_with_size(docs, block_bytes)
    n_partitions = shuffle_partitions(docs.sparkSession)
    shards = max(math.ceil(total_bytes / block_bytes), n_partitions)
    blocks = (
        texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))
        .repartition(n_partitions, "block")
        .groupBy("block")
    )
    load_block = partial(_Block, window=window, shards=shards)

    estimates = (
        blocks.applyInArrow(
            lambda rows: _build_sketch(load_block(rows)),
            "shard long, block long, codes binary, twice binary",
        )
        .groupBy("shard")
        .applyInArrow(_merge_and_estimate, "shard long, block long, suspect binary")
    )
    repeats = (
        blocks.cogroup(estimates.groupBy("block"))
        .applyInArrow(
            lambda rows, bitmaps: _find_candidate_windows(load_block(rows), bitmaps),
            "shard long, block long, digests binary, starts binary",
        )
        .groupBy("shard")
        .applyInArrow(_verify_candidates, "block long, starts binary")
    )
    deduped = blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        lambda rows, block_repeats: _remove_repeats(load_block(rows), block_repeats),
        "doc_id long, text string, n_words long, n_removed long,"
        " removed array<struct<start: long, end: long>>, copies long",
    )
    # Restore duplicate rows with a two-stage explode to avoid one very large array.
    return (
        deduped.withColumn("copies", F.expr("explode(sequence(copies, 1, -100000))"))
        .withColumn("copies", F.expr("explode(sequence(1, least(copies, 100000)))"))
        .drop("copies")
    )


def count_min_estimates(
    codes: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Build a count-min sketch of the given ``width`` and return each entry's estimated count."""
    estimates = np.full(len(codes), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        buckets = ((codes * np.uint64(multiplier) >> 32) * np.uint64(width) >> 32).view(
            np.int64
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts.astype(np.uint32))
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _prepare_docs_with_size(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows as (doc_id, text, copies), along with their total size in bytes.

    Rows with the same id and text hash to the same block. If they would exceed ``block_bytes``,
    they are pre-aggregated into two rows whose ``copies`` sum to the original count. Two rows are
    enough for the text to still be detected as repeated.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    [(total_bytes, max_group_bytes)] = (
        texts.groupBy(F.xxhash64("doc_id", "text"))
        .agg(
            F.sum(F.octet_length("text") + 8).alias("bytes"),
            F.count("*").alias("copies"),
        )
        .selectExpr("sum(bytes)", "max(bytes) FILTER (WHERE copies > 2)")
        .collect()
    )
    if (max_group_bytes or 0) <= block_bytes:
        return texts.withColumn("copies", F.lit(1).cast("long")), total_bytes or 0
    copies_expr = "explode(array_remove(array(1, count - 1), 0)) AS copies"
    return (
        texts.groupBy("doc_id", "text")
        .count()
        .selectExpr("doc_id", "text", copies_expr),
        total_bytes,
    )


class _Block:
    """A block's flattened word list, indexed deterministically across passes and task retries."""

    def __init__(self, rows: pa.Table, window: int, shards: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.window = window
        self.shards = shards
        self.rows = rows.drop_columns("text")
        self.texts = rows["text"].to_pylist()
        words_by_doc = [text.split() for text in self.texts]
        self.sizes = np.array([len(words) for words in words_by_doc], np.int64)
        self.words = list(chain.from_iterable(words_by_doc))

    def window_starts(self) -> np.ndarray:
        doc_ends = np.repeat(np.cumsum(self.sizes), self.sizes)
        return np.flatnonzero(np.arange(len(self.words)) + self.window <= doc_ends)

    def entries(self, starts: np.ndarray) -> np.ndarray:
        """Pack each window's shard id (upper 32 bits) and sketch hash code (lower 32 bits)."""
        n_words = len(self.words)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.words), np.uint64, n_words
        )
        powers = np.cumprod(np.full(n_words, _HASH_BASE, np.uint64))
        inverses = np.cumprod(np.full(n_words, pow(_HASH_BASE, -1, 1 << 64), np.uint64))
        prefix_sums = np.insert(np.cumsum(hashes * powers), 0, 0)
        window_hashes = (
            prefix_sums[starts + self.window] - prefix_sums[starts]
        ) * inverses[starts]
        return (window_hashes >> 32) % np.uint64(
            self.shards
        ) << 32 | window_hashes & 0xFFFFFFFF

    def digests(self, starts: np.ndarray) -> np.ndarray:
        text = b" ".join([b"", *self.words, b""])
        space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        bounds = zip(
            space_offsets[starts].tolist(), space_offsets[starts + self.window].tolist()
        )
        digests = [
            blake2b(text[start:end], digest_size=16).digest() for start, end in bounds
        ]
        return np.frombuffer(b"".join(digests), _DIGEST_DTYPE)


def _build_sketch(block: _Block) -> pa.Table:
    """Build the block's sparse sketch per shard: distinct hash codes and a bitmap of repeats."""
    entries, counts = np.unique(
        block.entries(block.window_starts()), return_counts=True
    )
    shards, slices = _find_runs(entries >> 32)
    return _build_shuffle_messages(
        shards,
        block.number,
        codes=[entries[slc].astype(np.uint32).tobytes() for slc in slices],
        twice=[np.packbits(counts[slc] > 1).tobytes() for slc in slices],
    )


def _merge_and_estimate(sketches: pa.Table) -> pa.Table:
    """Merge one shard's sketches and return a bitmap per block of codes with an estimate >= 2."""
    codes, slices = _unpack_arrays(sketches["codes"], np.dtype(np.uint32))
    counts = 1 + _unpack_bits(sketches["twice"], slices)
    is_candidate = (
        count_min_estimates(codes, counts, COUNTERS_PER_ENTRY * len(codes)) > 1
    )
    bitmaps = pa.array(
        [np.packbits(is_candidate[slc]).tobytes() for slc in slices], pa.binary()
    )
    return sketches.select(["shard", "block"]).append_column("suspect", bitmaps)


def _find_candidate_windows(block: _Block, bitmaps: pa.Table) -> pa.Table:
    """Return the digest and one start offset for each distinct window flagged by the sketch.

    Windows that repeat within the block need no cross-block verification. Their offsets are sent
    without digests, under a negative shard id unique to the block.
    """
    starts = block.window_starts()
    entries, entry_ids = np.unique(block.entries(starts), return_inverse=True)
    is_candidate = _unpack_bits(
        bitmaps.sort_by("shard")["suspect"], _find_runs(entries >> 32)[1]
    )[entry_ids]
    starts, shard_ids = starts[is_candidate], entries[entry_ids[is_candidate]] >> 32

    digests = block.digests(starts)
    group_ids = _encode_digests(digests)
    _, first_indices, group_sizes = np.unique(
        group_ids, return_index=True, return_counts=True
    )
    first_indices = first_indices[np.argsort(shard_ids[first_indices], kind="stable")]
    shards, slices = _find_runs(shard_ids[first_indices])
    starts_by_shard = [
        *(starts[first_indices[slc]] for slc in slices),
        starts[group_sizes[group_ids] > 1],
    ]
    return _build_shuffle_messages(
        [*shards, -1 - block.number],
        block.number,
        digests=[*(digests[first_indices[slc]].tobytes() for slc in slices), None],
        starts=[
            shard_starts.astype(np.uint32).tobytes() for shard_starts in starts_by_shard
        ],
    )


def _verify_candidates(suspects: pa.Table) -> pa.Table:
    """Keep the start offsets of one shard's candidate windows that also occur in another block."""
    if suspects["shard"][0].as_py() < 0:
        return suspects.select(["block", "starts"])
    starts, slices = _unpack_arrays(suspects["starts"], np.dtype(np.uint32))
    group_ids = _encode_digests(_unpack_arrays(suspects["digests"], _DIGEST_DTYPE)[0])
    is_repeated = np.bincount(group_ids)[group_ids] > 1
    confirmed = [starts[slc][is_repeated[slc]].tobytes() for slc in slices]
    return pa.table(
        {"block": suspects["block"], "starts": pa.array(confirmed, pa.binary())}
    )


def _remove_repeats(block: _Block, repeats: pa.Table) -> pa.Table:
    starts, _ = _unpack_arrays(repeats["starts"], np.dtype(np.uint32))
    coverage_deltas = np.zeros(len(block.words) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + block.window] -= 1
    removal_masks = np.split(
        np.cumsum(coverage_deltas[:-1]) > 0, np.cumsum(block.sizes)[:-1]
    )

    texts, spans = [], []
    for text, mask in zip(block.texts, removal_masks):
        boundaries = []
        if mask.any():
            text = b"".join(
                compress(_WORD_AND_SPACE_PATTERN.findall(text), (~mask).tolist())
            )
            boundaries = np.flatnonzero(
                np.diff(mask, prepend=False, append=False)
            ).tolist()
        texts.append(text.decode(errors="replace"))
        spans.append(list(zip(boundaries[::2], boundaries[1::2])))
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "text": pa.array(texts, pa.string()),
            "n_words": block.sizes,
            "n_removed": pa.array(map(np.count_nonzero, removal_masks), pa.int64()),
            "removed": pa.array(spans, _SPANS_TYPE),
            "copies": block.rows["copies"],
        }
    )


def _find_runs(sorted_values: np.ndarray) -> tuple[list[int], list[slice]]:
    """Return the distinct values of a sorted array and the slice covering each value's run."""
    values, sizes = np.unique(sorted_values, return_counts=True)
    return values.tolist(), _sizes_to_slices(sizes.tolist())


def _sizes_to_slices(sizes: list[int]) -> list[slice]:
    return [
        slice(end - size, end) for size, end in zip(sizes, np.cumsum(sizes).tolist())
    ]


def _build_shuffle_messages(
    shards: list[int], block_id: int, **payloads: list[bytes | None]
) -> pa.Table:
    shuffle_keys = {"shard": shards, "block": [block_id] * len(shards)}
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in shuffle_keys.items()}
        | {name: pa.array(values, pa.binary()) for name, values in payloads.items()}
    )


def _unpack_arrays(
    packed: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, list[slice]]:
    """Decode a binary column into one concatenated array, and return it with each row's slice."""
    buffers = packed.to_pylist()
    sizes = [len(buffer) // dtype.itemsize for buffer in buffers]
    return np.frombuffer(b"".join(buffers), dtype), _sizes_to_slices(sizes)


def _unpack_bits(packed: pa.ChunkedArray, slices: list[slice]) -> np.ndarray:
    bits = np.empty(slices[-1].stop if slices else 0, bool)
    for buffer, slc in zip(packed.to_pylist(), slices, strict=True):
        bits[slc] = np.unpackbits(
            np.frombuffer(buffer, np.uint8), count=slc.stop - slc.start
        )
    return bits


def _encode_digests(digests: np.ndarray) -> np.ndarray:
    values = pa.Array.from_buffers(
        pa.binary(16), len(digests), [None, pa.py_buffer(digests)]
    )
    return values.dictionary_encode().indices.to_numpy()
