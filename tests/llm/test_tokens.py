import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import tokens
from tablewright.llm.tokens import CachingEncoder, TokenizerFile
from tests.llm.corpus import random_text, sample_texts

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,;:!?'a1Σİ▁\x00\x1c\x85\xa0 　́北😀",
    "  ",
    "\n\n",
    "'s",
    "The",
    "<|endoftext|>",
    "<s>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)


@cache
def plain_tokenizer(name, plain_specials=True):
    """Return a reference function that encodes a full text directly with the tokenizer library."""
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name, plain_specials=True):
    return CachingEncoder(TokenizerFile.read(name, plain_specials=plain_specials))


@pytest.mark.parametrize(
    ("name", "plain_specials"),
    [(BYTES, True), (BYTES, False), (WORDS, False), (PIECES, True)],
)
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(name, plain_specials, texts):
    encoded = encoder(name, plain_specials).encode(pa.array(texts, pa.binary()))
    assert encoded.to_pylist() == list(
        map(plain_tokenizer(name, plain_specials), texts)
    )


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_cache_eviction_bounds_size_and_preserves_token_ids(
    sample_tables, monkeypatch, name
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 200_000)
    texts = [text for _, text in sample_texts(sample_tables)[:300]]
    small_cache_encoder = CachingEncoder(TokenizerFile.read(name))
    for batch in (texts[start : start + 10] for start in range(0, len(texts), 10)):
        assert small_cache_encoder.encode(
            pa.array(batch, pa.binary())
        ).to_pylist() == list(map(plain_tokenizer(name), batch))
        assert 100 < len(small_cache_encoder._words) < 15_000


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(TokenizerFile.read(BYTES).content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = random_text(20, 1) + ", and.\nmore"
    encoded = CachingEncoder(TokenizerFile(config_json.encode())).encode(
        pa.array([text], pa.binary())
    )
    assert encoded.to_pylist() == [Tokenizer.from_str(config_json).encode(text).ids]
