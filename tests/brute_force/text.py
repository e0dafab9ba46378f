"""Reference inverted index and search using dictionaries."""

import math
from collections import Counter, defaultdict
from itertools import groupby

from rookmill.functions.text import STOP_WORDS


def tokens(text: str | None) -> list[str]:
    runs = groupby((text or "").lower(), key=lambda char: char.isalnum() or char == "_")
    words = ("".join(run) for _, run in runs)
    return [
        w
        for w in words
        if w.isascii() and w.isalpha() and w[1:] and w not in STOP_WORDS
    ]


def best(scores: dict[int, float], k: int) -> list[tuple[int, int, float]]:
    """Return ``(rank, id, score)`` for the top ``k`` scores."""
    ids = sorted(scores, key=lambda doc_id: (-round(scores[doc_id], 9), doc_id))[
        : max(k, 0)
    ]
    return [(rank, doc_id, scores[doc_id]) for rank, doc_id in enumerate(ids, 1)]


class Index:
    def __init__(self, documents: list[dict]):
        counts = {
            document["id"]: Counter(tokens(document["content"]))
            for document in documents
        }
        self.df = Counter(
            word for word_counts in counts.values() for word in word_counts
        )
        self.idf = {
            w: math.log((len(counts) + 1) / (df + 1)) + 1 for w, df in self.df.items()
        }
        self.vectors = {
            doc_id: {
                word: n / word_counts.total() * self.idf[word]
                for word, n in word_counts.items()
            }
            for doc_id, word_counts in counts.items()
        }
        self.holders = defaultdict(dict)
        for doc_id, vector in self.vectors.items():
            for word, weight in vector.items():
                self.holders[word][doc_id] = weight

    def postings(self) -> list[tuple]:
        """Return ``(doc_id, word, df, weight)`` rows."""
        return [
            (doc_id, w, self.df[w], v[w])
            for doc_id, v in self.vectors.items()
            for w in v
        ]

    def hits(self, query: str | None, ranks: dict[int, float], k: int) -> list[tuple]:
        scores = {}
        for word in tokens(query):
            for doc_id, weight in self.holders[word].items():
                scores[doc_id] = (
                    scores.get(doc_id, 30 * ranks[doc_id])
                    + 0.7 * weight * self.idf[word]
                )
        return best(scores, k)

    def answers(self, requests: list[dict], ranks: dict[int, float]) -> list[tuple]:
        """Return ``(query_id, hit_rank, id, score)`` rows."""
        return [
            (query_id, *hit)
            for query_id, request in {
                request["query_id"]: request for request in requests
            }.items()
            if request["search_method"] in (None, "doc_at_a_time", "term_at_a_time")
            for hit in self.hits(
                request["query_text"],
                ranks,
                10 if request["top_k"] is None else request["top_k"],
            )
        ]

    def cosines(self) -> dict[int, dict[int, float]]:
        norms = {
            doc_id: math.hypot(*vector.values())
            for doc_id, vector in self.vectors.items()
        }
        result = {}
        for doc_id, vector in self.vectors.items():
            dot_products = Counter()
            for word, weight in vector.items():
                for other_id, other_weight in self.holders[word].items():
                    dot_products[other_id] += weight * other_weight
            result[doc_id] = {
                o: dot / norms[doc_id] / norms[o]
                for o, dot in dot_products.items()
                if o != doc_id
            }
        return result
