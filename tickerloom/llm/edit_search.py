"""Search texts for passages within an edit distance of indexed items, using CGK embeddings.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence: it emits
the current word, then advances by a random bit that depends on the word and the step. Walks over
similar sequences quickly realign after each edit, so their embeddings differ in few positions. A few
sampled positions then form a locality-sensitive hash (LSH) key, as in Zhang and Zhang's EmbedJoin (2017).

Long items are indexed in segments. At least one segment has no more than its share of the edits,
and any passage it matches is verified against the whole item.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickerloom.llm.words import (
    TokenizedTexts,
    distinct,
    expand_ranges,
    mix64,
    window_hashes,
)

SAMPLED_POSITIONS = 3
WORDS_PER_SEGMENT = 64
# Segments up to this multiple of the shortest length in a size class share its search window.
SIZE_CLASS_RATIO = 1.25
# Increment and upper limit for the number of walks. Past the limit, fewer positions are sampled instead.
MORE_WALKS, MOST_WALKS = 8, 256
CALIBRATION_TRIALS = 400
_WINDOW_CELLS = 1 << 17
_PREFILTER_BITS = 16
_LOW_32_BITS_MASK = 0xFFFFFFFF
_REPLACE, _INSERT, _DELETE = _EDITS = range(3)


@dataclass(frozen=True)
class RandomWalks:
    """Independent walks, each with a coin-flip seed and a weight (0 unless sampled) per step."""

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls, window: int, n_walks: int, n_positions: int, rng: np.random.Generator
    ) -> RandomWalks:
        """Generate walks that sample before the window ends, which takes ``2 * window`` steps on average."""
        n_steps = max(7 * window // 4, 1)
        coins, weights = rng.integers(
            1 << 64, size=(2, n_steps, n_walks), dtype=np.uint64
        ) | np.uint64(1)
        ranks = rng.random((n_steps, n_walks)).argsort(axis=0)
        return cls(coins, weights * (ranks < n_positions))

    def part(self, start: int, end: int) -> RandomWalks:
        """Return the walks in the slice ``start:end``."""
        return RandomWalks(self.coins[:, start:end], self.weights[:, start:end])

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Embed each row of word hashes with every walk, and hash the sampled positions into a key.

        A walk that reaches the window's last word stays there.
        """
        n_windows, width = windows.shape
        symbols = windows.ravel()
        cursors = np.tile(np.arange(n_windows) * width, (self.coins.shape[1], 1))
        ends = cursors[0] + width - 1
        keys = np.zeros(cursors.shape, np.uint64)
        for coins, weights in zip(self.coins, self.weights):
            current = symbols[cursors]
            sampled = np.flatnonzero(weights)
            keys[sampled] += current[sampled] * weights[sampled, None]
            cursors += (current * coins[:, None]).view(np.int64) < 0
            np.minimum(cursors, ends, out=cursors)
        return (keys.T >> np.uint64(32)).astype(np.uint32)


@dataclass(frozen=True)
class SizeClass:
    """An LSH index of similar-length segments, each covered by a leading and a trailing ``window``.

    The sorted ``keys`` map to ``places``, whose rows are (item index, offset within the item).
    """

    window: int
    max_edits: int
    walks: RandomWalks
    keys: np.ndarray
    key_places: np.ndarray
    places: np.ndarray

    @classmethod
    def build(
        cls, items: Sequence[np.ndarray], segments: np.ndarray, recall: float
    ) -> SizeClass:
        """Index ``segments``, given as sorted rows of (length, edits, item index, offset)."""
        window = int(segments[0, 0])
        max_edits = int(segments[:, 1].max())
        walks = _calibrate_walks(window, int(segments[-1, 0]), max_edits, recall)
        suffix_locations = segments[:, 2:] + np.outer(segments[:, 0] - window, [0, 1])
        locations = np.unique(np.vstack([segments[:, 2:], suffix_locations]), axis=0)
        keys = walks.keys(
            np.stack(
                [
                    items[item_idx][start : start + window]
                    for item_idx, start in locations
                ]
            )
        )
        order = np.argsort(keys, axis=None)
        location_indices = (order // keys.shape[1]).astype(np.int32)
        return cls(
            window, max_edits, walks, keys.ravel()[order], location_indices, locations
        )

    def candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair window indices with item locations that share a key. Duplicate windows are embedded once."""
        fingerprints = windows @ self.walks.coins[: self.window, 0]
        _, first_indices, unique_ids = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        keys = self.walks.keys(windows[first_indices])
        low, high = (
            np.searchsorted(self.keys, keys.ravel(), side) for side in ("left", "right")
        )
        matched_ids = np.repeat(np.arange(keys.size) // keys.shape[1], high - low)
        pairs = distinct(
            matched_ids << 32 | self.key_places[expand_ranges(low, high - low)]
        )
        low, high = (
            np.searchsorted(pairs >> 32, unique_ids, side) for side in ("left", "right")
        )
        locations = self.places[
            pairs[expand_ranges(low, high - low)] & _LOW_32_BITS_MASK
        ]
        return np.repeat(np.arange(len(windows)), high - low), locations


@dataclass(frozen=True)
class ItemIndex:
    """Items as arrays of word hashes, with their size classes and a bigram prefilter (``screen``)."""

    items: Sequence[np.ndarray]
    edit_rate: float
    classes: Sequence[SizeClass]
    screen: np.ndarray

    @classmethod
    def build(
        cls, items: Sequence[np.ndarray], edit_rate: float, recall: float
    ) -> ItemIndex:
        """Index every item in full, using enough walks to reach the target ``recall``."""
        remaining = np.array(
            sorted(_split_into_segments(items, edit_rate)), np.int64
        ).reshape(-1, 4)
        prefilter = np.zeros(
            1 << int(16 * remaining[:, 0].sum()).bit_length(), np.uint16
        )
        classes = []
        while len(remaining):
            in_class = remaining[:, 0] <= SIZE_CLASS_RATIO * remaining[0, 0]
            segments = remaining[in_class]
            remaining = remaining[~in_class]
            for length, _, item_idx, start in segments:
                slots = _bigram_slots(
                    items[item_idx][start : start + length], len(prefilter)
                )
                prefilter[slots[:-1]] |= 1 << len(classes) % _PREFILTER_BITS
            classes.append(SizeClass.build(items, segments, recall))
        return cls(items, edit_rate, classes, prefilter)

    def search(self, words: TokenizedTexts) -> list[tuple[int, int, int, int]]:
        """Return (text index, item index, edit distance, end) for each item's best match in each text.

        Texts are padded on both sides so that a window can align with a match missing its first words.
        """
        pad_width = max((size_class.window for size_class in self.classes), default=0)
        text_starts = words.bounds[:-1] + pad_width * np.arange(1, len(words.bounds))
        pad_positions = np.repeat(words.bounds, pad_width)
        padding = mix64(np.arange(1, pad_width + 1, dtype=np.uint64))
        hashes = np.insert(
            words.hashes(), pad_positions, np.tile(padding, len(words.bounds))
        )
        class_masks = self.screen[_bigram_slots(hashes, len(self.screen))]
        class_masks[pad_positions + np.arange(len(pad_positions))] = 0
        starts_by_item = defaultdict(set)
        best = {}
        text_ends = text_starts + words.counts()
        for start, item_idx in self._candidates(hashes, class_masks, text_ends):
            starts_by_item[item_idx].add(start)
        for item_idx, starts in starts_by_item.items():
            pattern = self.items[item_idx].tolist()
            max_edits = int(self.edit_rate * len(pattern))
            for text_idx, begin, end in _merge_regions(
                sorted(starts), 2 * max_edits, len(pattern) + 2 * max_edits
            ):
                begin = max(begin, text_starts[text_idx])
                end = min(end, text_ends[text_idx])
                distance, match_end = find_closest_passage(
                    pattern, hashes[begin:end].tolist()
                )
                if distance < best.get((text_idx, item_idx), (max_edits + 1,))[0]:
                    best[text_idx, item_idx] = distance, int(
                        begin + match_end - text_starts[text_idx]
                    )
        return sorted((*pair, *match) for pair, match in best.items())

    def _candidates(
        self, hashes: np.ndarray, class_masks: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ((text index, start), item index) candidates by looking up the windows' LSH keys.

        An edit breaks at most two bigrams, so a window that shares too few bigrams with the size
        class's segments cannot start a match and can be skipped without losing recall.
        """
        for class_idx, size_class in enumerate(self.classes):
            bigram_hits = np.flatnonzero(
                class_masks & (1 << class_idx % _PREFILTER_BITS)
            )
            min_hits = size_class.window - 1 - 2 * size_class.max_edits
            starts = (
                _find_dense_window_starts(bigram_hits, size_class.window - 1, min_hits)
                if min_hits > 0
                else np.arange(text_ends[-1])
            )
            offsets = np.arange(size_class.window)
            batch_size = _WINDOW_CELLS // max(size_class.window, 16)
            for i in range(0, len(starts), batch_size):
                batch = starts[i : i + batch_size]
                matched, locations = size_class.candidates(
                    hashes[batch[:, None] + offsets]
                )
                text_indices = np.searchsorted(text_ends, batch[matched], "right")
                item_starts = batch[matched] - locations[:, 1]
                yield from zip(
                    zip(text_indices.tolist(), item_starts.tolist()),
                    locations[:, 0].tolist(),
                )


def _split_into_segments(
    items: Sequence[np.ndarray], edit_rate: float
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (length, edit budget, item index, offset) for each segment of each item."""
    for item_idx, words in enumerate(items):
        n_segments = math.ceil(len(words) / WORDS_PER_SEGMENT)
        for start, end in pairwise(
            np.linspace(0, len(words), n_segments + 1).round().astype(int)
        ):
            yield end - start, int(
                edit_rate * len(words)
            ) // n_segments, item_idx, start


def _bigram_slots(hashes: np.ndarray, table_size: int) -> np.ndarray:
    return (window_hashes(hashes, 2) & np.uint64(table_size - 1)).view(np.int64)


def _find_dense_window_starts(
    hits: np.ndarray, width: int, min_hits: int
) -> np.ndarray:
    """Return the start of every window of ``width`` positions with at least ``min_hits`` hits."""
    first = hits[: max(len(hits) - min_hits + 1, 0)]
    last = hits[min_hits - 1 :]
    fits_window = last - first < width
    first = first[fits_window]
    earliest = last[fits_window] - width + 1
    # Adjacent ranges of starts overlap, so clip each to begin after the previous one ends.
    earliest[1:] = np.maximum(earliest[1:], first[:-1] + 1)
    return expand_ranges(earliest, first - earliest + 1)


def _merge_regions(
    starts: list[tuple[int, int]], before: int, after: int
) -> list[list[int]]:
    """Expand sorted (text index, start) pairs into regions, merging those that overlap."""
    regions = []
    for text_idx, start in starts:
        if regions and regions[-1][0] == text_idx and start - before <= regions[-1][2]:
            regions[-1][2] = start + after
        else:
            regions.append([text_idx, start - before, start + after])
    return regions


def _calibrate_walks(
    window: int, length: int, edits: int, recall: float
) -> RandomWalks:
    """Add walks until they reach ``recall`` on maximally edited copies, for every edit pattern.

    Edits are scattered, evenly spaced, contiguous, or at the start. Only a copy's first and last
    windows are tested, so a real search, which tests all, has higher recall. Keys with fewer sampled
    positions match more often; with none, every window that passes the prefilter is verified.
    """
    rng = np.random.default_rng(window)
    edit_patterns = (
        lambda: rng.choice(length, edits, replace=False),
        lambda: (rng.integers(length) + np.arange(edits) * length // max(edits, 1))
        % length,
        lambda: rng.integers(length - edits + 1) + np.arange(edits),
        lambda: np.arange(edits),
    )
    # Each trial holds the first and last windows of both the original and the edited copy.
    trials = rng.integers(
        1 << 64,
        size=(len(edit_patterns) * CALIBRATION_TRIALS, 2, 2, window),
        dtype=np.uint64,
    )
    for i, trial in enumerate(trials):
        item = rng.integers(1 << 63, size=length).tolist()
        for (first, last), words in zip(
            trial,
            (
                item,
                _apply_random_edits(
                    item, edit_patterns[i // CALIBRATION_TRIALS](), rng
                ),
            ),
        ):
            first[: len(words)], last[-len(words) :] = words[:window], words[-window:]

    for n_positions in range(SAMPLED_POSITIONS, 0, -1):
        walks = RandomWalks.draw(window, MOST_WALKS, n_positions, rng)
        missed = np.arange(len(trials))
        for n_walks in range(MORE_WALKS, MOST_WALKS + 1, MORE_WALKS):
            keys = walks.part(n_walks - MORE_WALKS, n_walks).keys(
                trials[missed].reshape(-1, window)
            )
            original_keys, edited_keys = keys.reshape(len(missed), 2, -1).transpose(
                1, 0, 2
            )
            missed = missed[(original_keys != edited_keys).all(axis=1)]
            if (
                np.bincount(missed // CALIBRATION_TRIALS, minlength=1).max()
                <= (1 - recall) * CALIBRATION_TRIALS / 2
            ):
                return walks.part(0, n_walks)
    return RandomWalks.draw(window, 1, 0, rng)


def _apply_random_edits(
    item: list[int], positions: np.ndarray, rng: np.random.Generator
) -> list[int]:
    """Return a copy randomly edited at ``positions``. Half the time, all edits use one operation."""
    operations = np.resize(
        rng.choice(_EDITS, rng.choice([1, len(item)])), len(positions)
    )
    edited = list(item)
    random_words = rng.integers(1 << 63, size=len(positions)).tolist()
    for pos, operation, word in sorted(
        zip(positions, operations, random_words), reverse=True
    ):
        edited[pos : pos + (operation != _INSERT)] = (
            [] if operation == _DELETE else [word]
        )
    return edited


def find_closest_passage(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the passage of ``text`` closest to ``pattern``.

    Uses the bit-vector algorithm of Myers (1999), which encodes a column of the dynamic programming
    table as bitmasks of its positive (``vp``) and negative (``vn``) vertical deltas.
    """
    match_masks = defaultdict(int)
    for pos, word in enumerate(pattern):
        match_masks[word] |= 1 << pos
    mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp = mask
    vn = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        eq = match_masks.get(word, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp) & mask, vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & mask
        vn = d0 & hp << 1 & mask
        if distance < best[0]:
            best = distance, end
    return best
