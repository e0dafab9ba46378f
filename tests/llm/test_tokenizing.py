from functools import cache
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from rookmill.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\t\r\x85\xa0 　aZ9.'é́Σ漢",
    "  ",
    "\n\n",
    "'s",
    "<|endoftext|>",
    "<end of word>",
]


@cache
def loaded(name: str) -> tuple[Encoder, Tokenizer]:
    path = get_tokenizer_path(name)
    return Encoder(Path(path).read_text(), cache_bytes=2000), Tokenizer.from_file(path)


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_texts_match_reference_on_cache_overflow(name):
    encoder, tokenizer = loaded(name)
    assert encoder.by_words
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [""],
        [generate_text(1, language="cc"), generate_text(0)],
    ):
        assert_same_ids(encoder, tokenizer, texts)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_arbitrary_texts_match_reference(name, texts):
    assert_same_ids(*loaded(name), texts)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_whitespace_around_added_tokens_matches_reference(name):
    encoder, tokenizer = loaded(name)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    spaces = ["", " ", "\n", "\n\n", " \n", "\n ", "  "]
    texts = [
        f"The end.{''.join(parts)}Next"
        for parts in product(spaces, [*added_tokens, ""], spaces)
    ]
    assert_same_ids(
        encoder, tokenizer, [*texts, f"a <end of word> \n\n{added_tokens[0]}"]
    )


def test_prepend_normalizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZERS[0]))
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.by_words
    assert_same_ids(encoder, tokenizer, EDGE_CASE_TEXTS[1:11])
