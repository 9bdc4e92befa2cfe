"""Per-line features for the quality model. None of them depends on a language's vocabulary."""

import string

import numpy as np
import pyarrow as pa

from skysieve.llm.texts import Words, mix64, parent_indices, run_bounds, span_hashes

# ASCII character classes. Unlisted ASCII characters are symbols; non-ASCII bytes count as letters.
_CHARACTER_CLASSES = {
    "letter": string.ascii_lowercase,
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".?",
    "pause": ",;:'\"()-",
    "space": " \t\n\v\f\r",
    "symbol": "",
}
_CLASS_INDEX = {name: index for index, name in enumerate(_CHARACTER_CLASSES)}
_CLASS_OF_BYTE = np.where(np.arange(256) < 0x80, _CLASS_INDEX["symbol"], 0).astype(
    np.uint8
)
for _name, _members in _CHARACTER_CLASSES.items():
    _CLASS_OF_BYTE[[*_members.encode()]] = _CLASS_INDEX[_name]

# Line length at which ratio features get half weight, since short lines carry little signal.
_HALF_WEIGHT_BYTES = 40


class Lines:
    """Features for the non-blank lines of a batch of texts, indexed consecutively across texts.

    The lines of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``. ``sizes`` holds the line
    lengths in bytes, and ``features`` has one row per line.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        line_ends = np.flatnonzero(words.data == 0x0A) + 1
        word_bounds = np.searchsorted(words.starts, np.append(0, line_ends))
        has_words = np.diff(word_bounds) > 0
        self.offsets = np.searchsorted(
            line_ends[has_words], words.text_offsets, side="right"
        )
        self.sizes = np.diff(line_ends, prepend=0)[has_words] - 1

        classes = _CLASS_OF_BYTE[words.data]
        bins = (
            parent_indices(np.diff(line_ends, prepend=0)) * len(_CHARACTER_CLASSES)
            + classes
        )
        counts = np.bincount(bins, minlength=len(line_ends) * len(_CHARACTER_CLASSES))
        counts = dict(
            zip(_CHARACTER_CLASSES, counts.reshape(len(line_ends), -1)[has_words].T)
        )

        start = word_bounds[:-1][has_words]
        end = word_bounds[1:][has_words]
        n_words, hashes = end - start, words.hashes()
        word_freqs = _count_occurrences(hashes, parent_indices(n_words))
        line_freqs = _count_occurrences(
            span_hashes(hashes, start, end), parent_indices(np.diff(self.offsets))
        )

        def mean_per_line(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, start, dtype=float) / n_words

        ratios = (
            counts["capital"] / self.sizes,
            counts["digit"] / self.sizes,
            np.sqrt(counts["symbol"] / self.sizes),
            np.minimum(counts["stop"] / n_words, 1),
            np.minimum(counts["pause"] / n_words, 1),
            1 - mean_per_line(1 / word_freqs),
            mean_per_line(word_freqs - 1) / n_words,
            mean_per_line(words.ends - words.starts <= 3),
            mean_per_line(classes[words.starts] == _CLASS_INDEX["capital"]),
            mean_per_line(classes[words.ends - 1] == _CLASS_INDEX["symbol"]),
            np.minimum(np.log(self.sizes / n_words), 4) / 4,
        )
        length_weight = self.sizes / (self.sizes + _HALF_WEIGHT_BYTES)
        self.features = np.column_stack(
            (
                np.ones(len(start)),
                length_weight,
                np.minimum(np.log(self.sizes), 10) / 10,
                classes[words.ends[end - 1] - 1] == _CLASS_INDEX["stop"],
                line_freqs > 1,
                np.minimum(np.log(line_freqs), 4) / 4,
                *(ratio * length_weight for ratio in ratios),
            )
        )


def with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, using a line's own at text boundaries."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    has_lines = np.diff(offsets) > 0
    first_lines = offsets[:-1][has_lines]
    last_lines = offsets[1:][has_lines] - 1
    prev_features[first_lines], next_features[last_lines] = (
        features[first_lines],
        features[last_lines],
    )
    return np.hstack((features, prev_features, next_features))


def _count_occurrences(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return, for each element, how often its hash occurs within its group."""
    keys = hashes ^ mix64(group_ids.astype(np.uint64))
    order = np.argsort(keys)
    run_lengths = np.diff(run_bounds(keys[order]))
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts
