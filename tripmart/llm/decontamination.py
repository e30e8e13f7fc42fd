"""Detect benchmark contamination in documents by approximate matching with a q-gram filter.

By the q-gram lemma, a text within k edits of a passage of m characters shares at least
m + 1 - q(k + 1) of its q-grams, and they lie on k + 1 adjacent diagonals. Shared q-grams are
therefore counted in diagonal bands that overlap by that much. Only bands that reach this
threshold can contain a match, so alignment runs only on those (Rasmussen, Stoye and Myers,
"Efficient q-gram filters for finding all epsilon-matches over a given length", 2006).

The benchmark is split into blocks of bounded size, which are indexed separately. Each block
requires one scan of the documents, and the documents are not shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import row_key, make_text_udf, with_row_key
from tripmart.operators.joins import lookup
from tripmart.session import materialize

_CHARS_PER_BATCH = 1 << 18
_HITS_PER_BATCH = 1 << 21
_BANDS_PER_BATCH = 2048
_PRESENCE_BITS = 22
_HASH_BASE = np.uint32(0x9E3779B1)
# Normalized text contains no newlines, so a run of them separates documents without matching.
_TEXT_SEPARATOR = "\n"
_MATCH_TYPE = pa.struct(
    [("item_id", pa.int64()), ("passage_no", pa.int32()), ("edits", pa.int32())]
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Texts are lowercased and their whitespace is collapsed before comparison. Each item is split
    evenly into passages of at least ``passage_chars`` so that partial quotes are also detected;
    a shorter item is a single passage. A match allows up to ``edit_rate`` edits per character.

    If ``excerpt_chars`` is set, a passage also matches when any substring of that length does. An
    extra passage overlaps each split boundary, so every such substring of the item is covered.

    Fuzzy matches of items shorter than ``min_chars`` are indistinguishable from chance. These
    items are skipped unless ``short_items`` is set, in which case the whole item must match
    exactly and on word boundaries.

    ``q`` and ``block_chars`` (the benchmark block size) affect performance only, not results.
    """

    edit_rate: float = 0.08
    passage_chars: int = 128
    min_chars: int = 40
    q: int = 10
    block_chars: int = 2_000_000
    excerpt_chars: int | None = None
    short_items: bool = False

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, 2 * self.passage_chars)
        if self.min_chars > self.passage_chars or self.least_shared(lengths).min() < 1:
            raise ValueError(
                "These passages may share no q-gram with a match; choose a lower q."
            )
        if (
            self.excerpt_chars
            and not self.min_chars <= self.excerpt_chars <= self.passage_chars
        ):
            raise ValueError(
                "An excerpt must have from min_chars to passage_chars characters."
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return (lengths * self.edit_rate + 1e-9).astype(np.int64)

    def least_shared(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match must share, for each passage length."""
        return lengths + 1 - self.q * (self.edit_budget(lengths) + 1)

    def passages(self, item: str) -> list[str]:
        """Return an item's normalized passages in order, followed by those spanning boundaries."""
        item = normalize(item)
        if len(item) < self.min_chars:
            return [item] if item and self.short_items else []
        num_passages = max(len(item) // self.passage_chars, 1)
        boundaries = [len(item) * n // num_passages for n in range(num_passages + 1)]
        ranges = list(pairwise(boundaries))
        if self.excerpt_chars:
            overlap = self.excerpt_chars - 1
            ranges += [
                (boundary - overlap, boundary + overlap)
                for boundary in boundaries[1:-1]
            ]
        return [item[start:end] for start, end in ranges]

    def spans(self, length: int) -> list[tuple[int, int]]:
        """Return the (start, length) spans to search for: the full passage and its excerpts."""
        if not self.excerpt_chars or length <= self.excerpt_chars:
            return [(0, length)]
        starts = range(length - self.excerpt_chars + 1)
        return [(0, length), *((start, self.excerpt_chars) for start in starts)]


def normalize(text: str) -> str:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space."""
    return " ".join(text.lower().split())


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the passages of ``benchmark`` (item_id, text) that occur in each row of ``docs``.

    Returns doc_id, item_id, the zero-based ``passage_no``, and ``edits``, the minimum edit distance
    of the passage or any of its excerpts. Null and empty texts on either side never match, long
    texts are not truncated, and null ids pass through. Duplicate documents produce duplicate rows,
    while benchmark items are deduplicated. Other columns are ignored.
    """
    block_matches = [
        materialize(
            docs.select("doc_id", F.inline(_make_match_udf(block, config)("text")))
        )
        for block in _split_passage_blocks(benchmark, config)
    ]
    return reduce(DataFrame.unionByName, block_matches)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_leaks` would match, preserving all columns."""

    def is_contaminated(block: DataFrame) -> Column:
        return F.size(_make_match_udf(block, config)("text")) > 0

    first_block, *other_blocks = _split_passage_blocks(benchmark, config)
    if other_blocks:
        keys = [
            materialize(docs.filter(is_contaminated(block)).select(row_key()))
            for block in other_blocks
        ]
        contaminated_keys = reduce(DataFrame.union, keys).toDF("key").distinct()
        docs = lookup(
            with_row_key(docs), contaminated_keys, ["key"], "left_anti"
        ).select("doc.*")
    return docs.filter(~is_contaminated(first_block))


def _split_passage_blocks(benchmark: DataFrame, config: MatchConfig) -> list[DataFrame]:
    passages_col = make_text_udf(config.passages, "array<string>")("text")
    passages = materialize(
        benchmark.select(
            F.col("item_id").cast("long"),
            F.posexplode(passages_col).alias("passage_no", "passage"),
        ).distinct()
    )
    [(total_chars,)] = passages.select(F.sum(F.length("passage"))).collect()
    num_blocks = math.ceil((total_chars or 1) / config.block_chars)
    block_id = F.pmod(F.xxhash64(*passages.columns), F.lit(num_blocks))
    return [passages.filter(block_id == i) for i in range(num_blocks)]


def _make_match_udf(block: DataFrame, config: MatchConfig) -> Callable[..., Column]:
    """Build an Arrow UDF that returns the block's passages found in each text."""
    passages = block.collect()
    passage_keys = [(item_id, passage_no) for item_id, passage_no, _ in passages]
    index = QGramIndex([row.passage for row in passages], config)

    def match_batch(texts: pa.Array) -> pa.Array:
        results = [
            [
                (*passage_keys[passage_id], edits)
                for passage_id, edits in matches.items()
            ]
            for chunk in _iter_normalized_chunks(texts)
            for matches in index.search(chunk)
        ]
        return pa.array(results, pa.list_(_MATCH_TYPE))

    return F.arrow_udf(
        match_batch, "array<struct<item_id: long, passage_no: int, edits: int>>"
    )


def _iter_normalized_chunks(texts: pa.Array) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(normalize(text.as_py() or ""))
        size += len(chunk[-1])
        if size >= _CHARS_PER_BATCH:
            yield chunk
            chunk, size = [], 0
    yield chunk


class QGramIndex:
    """Inverted index from q-gram hashes to their positions in the passages.

    Hash collisions only add candidates, so they cause no false negatives. Each q-gram occurrence
    is indexed once, regardless of how many spans overlap it. Passages shorter than ``min_chars``
    must match exactly and use Aho-Corasick instead.
    """

    def __init__(self, passages: list[str], config: MatchConfig):
        self.q = config.q
        self.characters = _to_code_points("".join(passages))
        sizes = np.array([len(passage) for passage in passages], np.int64)
        passage_starts = np.cumsum(sizes) - sizes
        spans_by_size = {
            size: np.array(config.spans(size), np.int32) for size in set(sizes.tolist())
        }
        spans = [spans_by_size[size] for size in sizes.tolist()]
        self.span_counts = np.array(list(map(len, spans)), np.int64)
        self.owners = np.repeat(np.arange(len(sizes), dtype=np.int32), self.span_counts)
        self.insets, self.lengths = np.concatenate(
            [np.empty((0, 2), np.int32), *spans]
        ).T
        self.starts = passage_starts.astype(np.int32)[self.owners] + self.insets
        self.budgets = config.edit_budget(self.lengths).astype(np.int32)
        self.least_shared = config.least_shared(self.lengths).astype(np.int32)
        self.first_spans = np.cumsum(self.span_counts) - self.span_counts
        self.lowest_bounds = np.minimum.reduceat(self.least_shared, self.first_spans)
        # A band is two adjacent strips of diagonals; a match's q-grams span at most one strip width.
        self.strip = int(self.budgets.max(initial=0)) + 1
        self.longest_match = int(self.lengths.max(initial=0)) + self.strip

        is_short = sizes < config.min_chars
        self.short = ahocorasick.Automaton()
        for passage_id in np.flatnonzero(is_short).tolist():
            if passages[passage_id] not in self.short:
                self.short.add_word(
                    passages[passage_id], (len(passages[passage_id]), [])
                )
            self.short.get(passages[passage_id])[1].append(passage_id)
        self.short.make_automaton()

        passage_ids, offsets = _ragged_indices(
            np.where(is_short, 0, sizes - self.q + 1)
        )
        hashes = _hash_qgrams(self.characters, self.q)[
            passage_starts[passage_ids] + offsets
        ]
        order = np.argsort(hashes)
        self.passage = passage_ids[order].astype(np.int32)
        self.offset = offsets[order].astype(np.int32)
        self.grams, posting_starts = np.unique(hashes[order], return_index=True)
        self.postings = np.append(posting_starts, len(hashes)).astype(np.int32)
        self.present = np.zeros(1 << _PRESENCE_BITS, bool)
        self.present[self.grams >> 32 - _PRESENCE_BITS] = True

    def search(self, texts: list[str]) -> list[dict[int, int]]:
        """For each normalized text, map matching passage indices to their minimum edit distance."""
        # The padding is wide enough that no alignment can span two texts.
        padding = _TEXT_SEPARATOR * 4 * self.strip
        boundaries = (
            np.cumsum([len(text) + len(padding) for text in texts]) - len(padding) // 2
        )
        code_points = _to_code_points(padding.join(texts))
        matches = [self._short_matches(text) for text in texts]
        for candidates in self._candidates(code_points, 0):
            for text_id, passage_id, edits in self._verified(
                code_points, boundaries, *candidates
            ):
                matches[text_id][passage_id] = min(
                    edits, matches[text_id].get(passage_id, edits)
                )
        return matches

    def _short_matches(self, text: str) -> dict[int, int]:
        matches = {}
        for last_pos, (length, passage_ids) in (
            self.short.iter(text) if len(self.short) else ()
        ):
            if not _is_mid_word(text, last_pos + 1 - length) and not _is_mid_word(
                text, last_pos + 1
            ):
                matches.update(dict.fromkeys(passage_ids, 0))
        return matches

    def _candidates(
        self, text: np.ndarray, offset: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate spans with their diagonals and shared q-gram counts.

        A text that is too long or has too many hits is split recursively into overlapping halves.
        """
        can_split = len(text) > 4 * self.longest_match
        hits = (
            None
            if can_split and len(text) > 4 * _CHARS_PER_BATCH
            else self._shared_grams(text)
        )
        if hits is None or can_split and hits[2].sum() > _HITS_PER_BATCH:
            mid = len(text) // 2
            yield from self._candidates(text[: mid + self.longest_match], offset)
            yield from self._candidates(text[mid:], offset + mid)
            return
        for spans, diagonals, hit_counts in self._bands_reaching_bound(*hits):
            yield spans, diagonals + offset, hit_counts

    def _verified(
        self,
        text: np.ndarray,
        boundaries: np.ndarray,
        spans: np.ndarray,
        diagonals: np.ndarray,
        hit_counts: np.ndarray,
    ) -> list[list[int]]:
        """Verify candidates and return [text index, passage index, minimum edits] for each match.

        One edit destroys at most q q-grams, which gives a lower bound on a span's edit distance.
        For each (text, passage) pair, the span with the smallest bound is aligned first, followed
        by any span that could still improve on it.
        """
        lengths = self.lengths[spans]
        text_ids = boundaries[:-1].searchsorted(diagonals + self.strip + lengths // 2)
        lower_bounds = np.maximum((lengths - hit_counts) // self.q, 0)
        pairs, pair_ids = np.unique(
            text_ids << 32 | self.owners[spans], return_inverse=True
        )
        order = np.lexsort((-hit_counts, lengths, lower_bounds))
        is_first = np.zeros(len(spans), bool)
        is_first[order[np.unique(pair_ids[order], return_index=True)[1]]] = True

        min_edits = np.full(len(pairs), self.strip)
        # The longest span determines a batch's runtime, so batch the many excerpts separately.
        is_full_passage = spans == self.first_spans[self.owners[spans]]
        for mask in (
            is_first,
            ~is_first & ~is_full_passage,
            ~is_first & is_full_passage,
        ):
            pending = np.flatnonzero(mask & (lower_bounds < min_edits[pair_ids]))
            for start in range(0, len(pending), _BANDS_PER_BATCH):
                batch = pending[start : start + _BANDS_PER_BATCH]
                edits = self._align(text, spans[batch], diagonals[batch])
                within_budget = edits <= self.budgets[spans[batch]]
                np.minimum.at(
                    min_edits, pair_ids[batch[within_budget]], edits[within_budget]
                )
        matches = np.stack([pairs >> 32, pairs & 0xFFFFFFFF, min_edits], axis=1)
        return matches[min_edits < self.strip].tolist()

    def _shared_grams(
        self, text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text positions of indexed q-grams and each posting list's start and length."""
        hashes = _hash_qgrams(text, self.q)
        positions = np.flatnonzero(self.present.take(hashes >> 32 - _PRESENCE_BITS))
        entries = np.searchsorted(self.grams, hashes[positions]).clip(
            max=len(self.grams) - 1
        )
        is_indexed = self.grams[entries] == hashes[positions]
        starts = self.postings[entries[is_indexed]]
        return (
            positions[is_indexed],
            starts,
            self.postings[entries[is_indexed] + 1] - starts,
        )

    def _bands_reaching_bound(
        self,
        positions: np.ndarray,
        posting_starts: np.ndarray,
        posting_lengths: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the span, lowest diagonal and hit count of bands that meet the q-gram threshold.

        Hits are first counted per passage and band. Only bands that meet the lowest threshold
        among the passage's spans are then recounted per span.
        """
        hit_ids, local_indices = _ragged_indices(posting_lengths)
        postings = posting_starts[hit_ids] + local_indices
        offsets = self.offset[postings]
        strips = (positions[hit_ids] - offsets + self.longest_match) // self.strip
        keys = self.passage[postings].astype(np.int64) << 32 | strips
        sorted_hits = np.sort(keys * self.longest_match + offsets)
        keys, hit_counts = np.unique(keys, return_counts=True)
        hit_counts[:-1] += np.where(np.diff(keys) == 1, hit_counts[1:], 0)
        keys = keys[hit_counts >= self.lowest_bounds[keys >> 32]]

        for i in range(0, len(keys), _BANDS_PER_BATCH):
            band_ids, local_indices = _ragged_indices(
                self.span_counts[keys[i : i + _BANDS_PER_BATCH] >> 32]
            )
            batch_keys = keys[i + band_ids]
            spans = self.first_spans[batch_keys >> 32] + local_indices
            starts = (
                np.stack([batch_keys, batch_keys + 1]) * self.longest_match
                + self.insets[spans]
            )
            ends = starts + self.lengths[spans] - self.q + 1
            hit_counts = (
                sorted_hits.searchsorted(ends) - sorted_hits.searchsorted(starts)
            ).sum(0)
            diagonals = (
                (batch_keys & 0xFFFFFFFF) * self.strip
                - self.longest_match
                + self.insets[spans]
            )
            meets_threshold = hit_counts >= self.least_shared[spans]
            yield spans[meets_threshold], diagonals[meets_threshold], hit_counts[
                meets_threshold
            ]

    def _align(
        self, text: np.ndarray, spans: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Compute each span's banded edit distance. Values over its edit budget may be inexact.

        The computation is vectorized across bands, one span character at a time. Bands are widened
        on both sides to allow for edits before the first shared q-gram or after the last.
        """
        lengths = self.lengths[spans]
        budget = int(self.budgets[spans].max())
        width = 2 * (self.strip + budget)
        last_rows = set((lengths - 1).tolist())
        positions = diagonals - budget + np.arange(lengths.max() + width)[:, None]
        region = text.take(positions, mode="clip")
        region[(positions < 0) | (positions >= len(text))] = ord(_TEXT_SEPARATOR)
        rows = self.starts[spans] + np.arange(lengths.max())[:, None]

        costs = np.zeros(
            (width, len(spans)), np.min_scalar_type(len(rows) + budget + 1)
        )
        min_edits = np.empty(len(spans), np.int64)
        # Any insertion run length within the budget is a sum of these powers of two.
        strides = [1 << bit for bit in range(budget.bit_length())]
        for row, span_chars in enumerate(self.characters.take(rows, mode="clip")):
            deletion_costs = costs[1:] + 1
            costs += region[row : row + width] != span_chars
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for stride in strides:
                np.minimum(costs[stride:], costs[:-stride] + stride, out=costs[stride:])
            if row in last_rows:
                np.copyto(min_edits, costs.min(axis=0), where=lengths == row + 1)
        return min_edits


def _is_mid_word(text: str, pos: int) -> bool:
    """Return whether ``pos`` has a lowercase letter or digit on both sides.

    Uncased scripts are excluded because they may not separate words with spaces.
    """
    return 0 < pos < len(text) and all(
        c.islower() or c.isdigit() for c in text[pos - 1 : pos + 1]
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_qgrams(text: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(text) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += text[offset : offset + len(hashes)]
        hashes *= _HASH_BASE
    return hashes


def _ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and in-row offset for a ragged array with these row sizes."""
    row_ids = np.repeat(np.arange(len(sizes)), sizes)
    return row_ids, np.arange(len(row_ids)) - (np.cumsum(sizes) - sizes)[row_ids]
