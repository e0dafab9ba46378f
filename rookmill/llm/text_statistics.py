"""Document-level text quality features that need no language-specific word lists."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rookmill.llm.batches import flat

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\v\f\r",
    "line_break": b"\n",
    "full_stop": b".",
    "comma": b",;:",
    "emphasis": b"!?",
    "quote": b"'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
SENTENCE_ENDS = tuple(b".!?\"'")
WORD_STATISTICS = (
    "words",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_quadruple_share",
)
LINE_STATISTICS = (
    "lines",
    "mean_line_bytes",
    "longest_line_share",
    "finished_line_share",
    "repeated_line_share",
    "repeated_line_byte_share",
)
FEATURE_NAMES = (
    "bytes",
    *(f"{name}_share" for name in BYTE_CLASSES),
    *WORD_STATISTICS,
    *LINE_STATISTICS,
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. Empty text yields all zeros."""
    columns = [
        *_compute_byte_statistics(texts),
        *_compute_word_statistics(texts),
        *_compute_line_statistics(texts),
    ]
    return np.column_stack(columns).astype(np.float32)


class _TextSegments:
    """The non-empty words or lines of a batch of texts, flattened into one array."""

    def __init__(self, segment_lists: pa.ListArray):
        segments = segment_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(segments), 0)
        encoded = segments.filter(is_non_empty).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = (
            pc.list_parent_indices(segment_lists).filter(is_non_empty).to_numpy()
        )
        self.bytes = pc.binary_length(self.distinct).to_numpy()[self.codes]
        self.counts = np.bincount(self.owners, minlength=len(segment_lists))
        # Keys match only for identical segments within the same text.
        self.keys = self.owners * len(self.distinct) + self.codes

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.counts))

    def mean(self, values: np.ndarray) -> np.ndarray:
        return self.total(values) / self.counts.clip(min=1)

    def largest(self, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(self.counts), values.dtype)
        np.maximum.at(maxima, self.owners, values)
        return maxima

    def ahead(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` segments later in the same text (like SQL LEAD), or -1."""
        lead_values = np.full(len(values), -1)
        in_same_text = self.owners[offset:] == self.owners[:-offset]
        lead_values[:-offset] = np.where(in_same_text, values[offset:], -1)
        return lead_values


def _compute_byte_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flat(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values(), start=1):
        byte_to_class[list(class_bytes)] = class_id
    sizes = np.diff(offsets)
    num_classes = len(BYTE_CLASSES) + 1
    bin_indices = (np.arange(len(texts)) * num_classes).repeat(
        sizes
    ) + byte_to_class.take(data)
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return [sizes, *(counts[:, 1:].T / sizes.clip(min=1))]


def _compute_word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = _TextSegments(pc.ascii_split_whitespace(texts))
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    unigrams, unigram_counts = _factorize_with_counts(words.keys)
    bigrams, bigram_counts = _factorize_with_counts(
        unigrams * (len(unigrams) + 1) + words.ahead(unigrams, 1)
    )
    _, fourgram_counts = _factorize_with_counts(
        bigrams * (len(bigrams) + 1) + words.ahead(bigrams, 2)
    )
    return [
        words.counts,
        words.mean(words.bytes),
        words.largest(words.bytes),
        words.mean(words.bytes <= 3),
        words.mean(words.bytes >= 10),
        words.mean(~has_letter[words.codes]),
        words.largest(unigram_counts) / words.counts.clip(min=1),
        words.mean(unigrams == words.ahead(unigrams, 1)),
        *(
            words.mean(counts > 1)
            for counts in (unigram_counts, bigram_counts, fourgram_counts)
        ),
    ]


def _compute_line_statistics(texts: pa.Array) -> list[np.ndarray]:
    lines = _TextSegments(
        pc.split_pattern(pc.replace_substring(texts, "\r", "\n"), "\n")
    )
    data, offsets = flat(lines.distinct)
    ends_sentence = np.isin(data[offsets[1:] - 1], SENTENCE_ENDS)
    is_duplicate = _factorize_with_counts(lines.keys)[1] > 1
    total_bytes = lines.total(lines.bytes).clip(min=1)
    return [
        lines.counts,
        lines.mean(lines.bytes),
        lines.largest(lines.bytes) / total_bytes,
        lines.mean(ends_sentence[lines.codes]),
        lines.mean(is_duplicate),
        lines.total(lines.bytes * is_duplicate) / total_bytes,
    ]


def _factorize_with_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys`` and return each element's code and occurrence count."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.bincount(codes)[codes]
