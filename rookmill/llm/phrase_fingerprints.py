"""Fingerprints for estimating compression-based similarity between texts.

Text is parsed as in LZ78: each phrase is the shortest next substring not yet in the dictionary. The
fingerprint is a bottom-k sketch of the phrase hashes, and comparing two fingerprints estimates the
Jaccard similarity of their dictionaries (Raff and Nicholas, KDD 2017).
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from rookmill.llm.batches import split_batches, sanitize_text

SIGNATURE_SIZE = 128
HASH_DTYPE = ">u4"


def fingerprint_documents(
    documents: DataFrame,
    compare_with: Sequence[str] = (),
    passthrough_cols: Sequence[str] = ("doc_id",),
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Return ``passthrough_cols`` and the ``fingerprint`` of the full ``text`` for each row.

    Each text column ``c`` in ``compare_with`` adds ``c_fingerprint`` and ``c_likeness``, its
    estimated similarity to ``text`` from 0 to 1. No shuffle is required.

    A fingerprint holds up to ``size`` hashes of 8 hex digits in ascending order. It depends only on
    the text, so identical texts and duplicate rows get the same fingerprint. Null or empty text has
    an empty fingerprint, with similarity 1 to itself and 0 to any other. Other columns are ignored.
    Empty input gives an empty result.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Cache recent signatures, since texts recur when rows are compared with their neighbours.
        cached_signature = lru_cache(2 * len(compare_with) + 2)(
            lambda text: compute_signature(text, size)
        )
        for batch in split_batches(batches, "text"):
            rows = zip(*(batch[name].to_pylist() for name in ("text", *compare_with)))
            signatures, *comparison_signatures = zip(
                *([cached_signature(text) for text in row] for row in rows)
            )
            columns = {"carried": batch["carried"], "fingerprint": _to_hex(signatures)}
            for name, other in zip(compare_with, comparison_signatures):
                columns[f"{name}_fingerprint"] = _to_hex(other)
                columns[f"{name}_likeness"] = [
                    estimate_jaccard_similarity(a, b, size)
                    for a, b in zip(signatures, other)
                ]
            yield pa.record_batch(columns)

    texts = documents.select(
        F.struct(*passthrough_cols).alias("carried"),
        *(sanitize_text(name).alias(name) for name in ("text", *compare_with)),
    )
    schema = texts.select("carried").schema.add("fingerprint", "string")
    for name in compare_with:
        schema.add(f"{name}_fingerprint", "string").add(f"{name}_likeness", "double")
    return texts.mapInArrow(fingerprint_batches, schema).select(
        "carried.*", *schema.names[1:]
    )


def extract_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of a text. A trailing phrase already in it is ignored."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def compute_signature(text: str, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """Return the ``size`` smallest distinct hashes of a text's phrases."""
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, extract_phrases(text))), np.uint32
    )
    return _bottom_k_distinct(hashes, size)


def parse_fingerprint(fingerprint: str) -> np.ndarray:
    """Decode a stored hex fingerprint into a signature for comparison."""
    return np.frombuffer(bytes.fromhex(fingerprint), HASH_DTYPE).astype(np.uint32)


def estimate_jaccard_similarity(
    first: np.ndarray, second: np.ndarray, size: int = SIGNATURE_SIZE
) -> float:
    """Return the fraction of the union's ``size`` smallest hashes that occur in both signatures."""
    combined = np.concatenate([first, second])
    sample = _bottom_k_distinct(combined, size)
    return (
        np.count_nonzero(combined <= sample[-1]) / len(sample) - 1
        if len(sample)
        else 1.0
    )


def _bottom_k_distinct(hashes: np.ndarray, k: int) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first_occurrence = np.ones(len(sorted_hashes), bool)
    is_first_occurrence[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first_occurrence][:k].copy()


def _to_hex(signatures: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashes.astype(HASH_DTYPE).tobytes().hex() for hashes in signatures]
    )
