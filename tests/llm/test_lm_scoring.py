import random
from collections import Counter
from itertools import pairwise, product
from math import log10, prod

import numpy as np
import pyarrow as pa
import pytest

from rookmill.llm.batches import lengths_to_offsets
from rookmill.llm.hidden_markov import HiddenMarkovModel, aggregate_expected_counts
from rookmill.llm.lm_scoring import fit_text_model, look_up_tokens, score_texts
from rookmill.sources.tables import small_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, collect_sorted_rows

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 3, 2], [3, 0, 0]]


@pytest.fixture(scope="module")
def chain():
    dirichlet = np.random.default_rng(5).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3)
    )


def compute_path_probabilities(hmm, symbols) -> dict[tuple, float]:
    return {
        path: hmm.initial[path[0]]
        * prod(hmm.transitions[transition] for transition in pairwise(path))
        * prod(hmm.emissions[emission] for emission in zip(path, symbols))
        for path in product(range(3), repeat=len(symbols))
    }


def tokenize(text: str | None) -> list[str]:
    return [*(word.decode() for word in (text or "").encode().lower().split()), ""]


def test_forward_algorithm_sums_over_all_paths(chain):
    offsets = lengths_to_offsets([len(symbols) for symbols in SEQUENCES])
    actual = chain.log10_likelihoods(np.concatenate(SEQUENCES), offsets)
    assert actual == pytest.approx(
        [log10(sum(compute_path_probabilities(chain, s).values())) for s in SEQUENCES]
    )


def test_expected_counts_across_partitions_match_brute_force(spark, chain):
    expected = np.zeros((3, 1 + 3 + 4))
    for symbols in SEQUENCES:
        path_probs = compute_path_probabilities(chain, symbols)
        for path, probability in path_probs.items():
            cells = [(path[0], 0), *((a, 1 + b) for a, b in pairwise(path))]
            for cell in cells + [
                (state, 4 + symbol) for state, symbol in zip(path, symbols)
            ]:
                expected[cell] += probability / sum(path_probs.values())
    rows = [(np.array(symbols, "<u2").tobytes(),) for symbols in SEQUENCES]
    sequences_df = small_table(spark, rows, "symbols binary").repartition(2)
    assert aggregate_expected_counts(sequences_df, chain) == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("window_symbols", [1, 700, 10**6])
def test_windowed_counts_match_full_forward_backward_pass(chain, window_symbols):
    lengths = [3, 5000, 1, 1200]
    expected = np.zeros((3, 1 + 3 + 4))
    sequences = [
        np.random.default_rng(length).integers(4, size=length) for length in lengths
    ]
    for symbols in sequences:
        emissions = chain.emissions.T[symbols]
        forward = [chain.initial * emissions[0]]
        backward = [np.ones(3)]
        for forward_emission, backward_emission in zip(emissions[1:], emissions[:0:-1]):
            forward.append(
                forward[-1] / forward[-1].sum() @ chain.transitions * forward_emission
            )
            backward.insert(
                0,
                chain.transitions
                @ (backward_emission * backward[0])
                / backward[0].sum(),
            )
        for step, symbol in enumerate(symbols):
            posterior = (
                forward[step] * backward[step] / (forward[step] @ backward[step])
            )
            expected[:, [4 + symbol, *[0] * (step == 0)]] += posterior[:, None]
            if step:
                pair_weights = np.outer(
                    forward[step - 1], emissions[step] * backward[step]
                )
                expected[:, 1:4] += (
                    pair_weights
                    * chain.transitions
                    / (pair_weights * chain.transitions).sum()
                )
    actual = chain.expected_counts(
        np.concatenate(sequences), lengths_to_offsets(lengths), window_symbols
    )
    assert actual == pytest.approx(expected)


def test_long_texts_without_whitespace_are_counted_but_not_broadcast(spark):
    docs_df = documents(spark, [(n, f"{n % 20}{'漢字' * 2000}") for n in range(40)])
    model = fit_text_model(docs_df, states=2, iterations=1)
    assert model.vocabulary.held.value["token"].to_pylist() == [""]
    assert {row.n_known for row in score_texts(docs_df, model).collect()} == {2}


def test_every_frequent_token_can_have_a_unique_symbol(spark):
    words = [f"w{i}" for i in range(60_000)]
    texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ] * 20
    model = fit_text_model(documents(spark, enumerate(texts)), 2, 1, token_symbols=None)
    symbols, _ = look_up_tokens(pa.array(words), model.vocabulary.held.value)
    assert len(set(symbols)) == len(words) and symbols.max() >= 2**16
    row = score_texts(documents(spark, [(1, texts[-1])]), model).first()
    assert row.score == pytest.approx(row.base_score, rel=0.05)


def test_edge_case_scores_match_reference_log_space_forward_pass(spark):
    train_rows = EDGE_CASE_ROWS[:8] + [(n, generate_text(n)) for n in range(30)] * 2
    model = fit_text_model(
        documents(spark, train_rows), states=3, iterations=2, held_tokens=40
    )
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    assert (model.vocabulary.tokens, model.vocabulary.distinct) == (
        counts.total(),
        len(counts),
    )
    broadcast_vocab = model.vocabulary.held.value
    assert 0 < len(broadcast_vocab) <= 40

    symbols, _ = look_up_tokens(pa.array(list(counts)), broadcast_vocab)
    smoothed_counts = np.bincount(
        symbols, np.add(list(counts.values()), 1), len(model.symbol_mass)
    )
    assert (smoothed_counts + 1 == model.symbol_mass).all()
    assert model.chain.emissions.sum(axis=1) == pytest.approx(1)

    expected = []
    total_mass = counts.total() + len(counts) + 1
    for doc_id, text in EDGE_CASE_ROWS:
        tokens, log_predicted = tokenize(text), np.log(model.chain.initial)
        for token, symbol in zip(
            tokens, look_up_tokens(pa.array(tokens), broadcast_vocab)[0]
        ):
            token_prob = (counts[token] + 1) / model.symbol_mass[symbol]
            log_joint = log_predicted + np.log(
                model.chain.emissions[:, symbol] * token_prob
            )
            log_predicted = np.logaddexp.reduce(
                log_joint[:, None] + np.log(model.chain.transitions)
            )
        base_score = sum(log10((counts[t] + 1) / total_mass) for t in tokens)
        n_known = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_known,
                base_score,
                np.logaddexp.reduce(log_joint) / np.log(10),
            )
        )
    assert_rows(score_texts(documents(spark, EDGE_CASE_ROWS), model), expected)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    def generate_bilingual_text(seed):
        return f"{generate_text(seed, 150, 'aa')} {generate_text(seed, 150, 'cc')}"

    model = fit_text_model(
        documents(spark, [(n, generate_bilingual_text(n)) for n in range(300)]),
        states=4,
    )
    words = generate_bilingual_text(999).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    ordered, shuffled = sorted(
        score_texts(documents(spark, enumerate(texts)), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > max(ordered.base_score, shuffled.score) + 0.1 * len(words)


def test_empty_tables(spark):
    model = fit_text_model(documents(spark, []), iterations=1)
    assert score_texts(documents(spark, []), model).count() == 0
    ((*leading_fields, score),) = collect_sorted_rows(
        score_texts(documents(spark, [(1, "new words")]), model)
    )
    assert leading_fields == [1, 3, 0, 0.0] and -100 < score < 0
