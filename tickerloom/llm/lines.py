"""Compute line metrics for a batch of texts inside a task. Words and lines are compared exactly."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.words import prefix_sums, split_words

# Markup and decorative characters that count as symbols.
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SENTENCE_END_PATTERN = r"""[.!?。！？]["'”’»)]*$"""


@dataclass(frozen=True)
class LineMetrics:
    """Metrics for non-blank lines. Text ``i`` spans the lines ``bounds[i]:bounds[i + 1]``.

    ``has_word`` flags the non-blank lines among all lines, and ``all_bounds`` holds each text's
    offsets into all lines.
    """

    has_word: np.ndarray
    all_bounds: np.ndarray
    bounds: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer values for each text."""
        return np.diff(prefix_sums(values)[self.bounds])


def compute_line_metrics(texts: pa.Array) -> LineMetrics:
    """Split texts on newlines and compute each line's ``COUNT_COLUMNS`` and language-agnostic features."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.values
    all_bounds = line_lists.offsets.to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(all_bounds))
    words = split_words(lines)
    has_word = words.counts() > 0
    word_counts = words.counts()[has_word]
    line_starts = words.bounds[:-1][has_word]
    text_indices = text_indices[has_word]

    def map_to_words(vocabulary_values: pa.Array) -> np.ndarray:
        return vocabulary_values.to_numpy(zero_copy_only=False)[words.codes]

    def sum_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, line_starts, dtype=np.int64)

    vocabulary = words.vocabulary
    symbol_counts = map_to_words(pc.count_substring_regex(vocabulary, SYMBOL_PATTERN))
    line_codes = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    counts = {
        "n_words": word_counts,
        "word_chars": sum_per_line(map_to_words(pc.utf8_length(vocabulary))),
        "n_symbols": sum_per_line(symbol_counts),
        "n_dup_lines": _is_duplicate(_factorize_pairs(text_indices, line_codes)),
        "n_repeat_words": sum_per_line(
            _in_repeated_window(words.codes, np.repeat(text_indices, word_counts))
        ),
    }

    ends_sentence = map_to_words(
        pc.match_substring_regex(vocabulary, _SENTENCE_END_PATTERN)
    )
    is_capitalised = map_to_words(pc.utf8_is_title(vocabulary))
    repeats_previous = np.diff(words.codes, prepend=-1) == 0
    repeats_previous[line_starts] = False
    word_flags = (
        map_to_words(pc.utf8_is_alpha(vocabulary)),
        map_to_words(pc.utf8_is_upper(vocabulary)),
        map_to_words(pc.match_substring_regex(vocabulary, "[0-9]")),
        symbol_counts > 0,
        is_capitalised,
        ends_sentence,
        repeats_previous,
    )
    is_first = np.diff(text_indices, prepend=-1) != 0
    is_last = np.diff(text_indices, append=-1) != 0
    features = [
        np.ones(len(word_counts)),
        np.log(word_counts),
        1 / word_counts,
        np.log(counts["word_chars"] / word_counts),
        *(sum_per_line(flag) / word_counts for flag in word_flags),
        counts["n_repeat_words"] / word_counts,
        counts["n_dup_lines"],
        is_capitalised[line_starts],
        ends_sentence[line_starts + word_counts - 1],
        is_first,
        is_last,
        (is_first | is_last) * np.log(word_counts),
    ]
    bounds = prefix_sums(has_word)[all_bounds]
    return LineMetrics(has_word, all_bounds, bounds, counts, np.column_stack(features))


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 32-bit integers, assigning codes in order of first occurrence."""
    pairs = pa.array(left.astype(np.int64) << 32 | right)
    return pairs.dictionary_encode().indices.to_numpy()


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _in_repeated_window(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Flag words in n-grams that repeat within their text. Only repeated prefixes are extended."""
    text_indices = np.append(text_indices, -1)
    starts = np.arange(len(codes))
    ngram_ids = text_indices[:-1]
    for offset in range(REPEAT_WINDOW):
        in_same_text = text_indices[starts + offset] == text_indices[starts]
        starts = starts[in_same_text]
        ngram_ids = _factorize_pairs(ngram_ids[in_same_text], codes[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask
