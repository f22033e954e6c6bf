import itertools
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import word_encoder
from loadbay.llm.tokens import BYTE_LEVEL_VOCAB_FILE, WORD_LEVEL_VOCAB_FILE
from loadbay.llm.word_encoder import WordEncoder
from tests.llm.corpus import library_ids, generate_text

WHITE_SPACE = list(
    map(
        chr,
        [
            0x09,
            0x0A,
            0x0B,
            0x0D,
            0x1F,
            0x20,
            0x20,
            0x85,
            0xA0,
            0x1680,
            0x2003,
            0x2028,
            0x3000,
        ],
    )
)
FUZZ_FRAGMENTS = [
    *WHITE_SPACE,
    *"aZ9.,^'éΣ東🙂",
    chr(0x301),
    "'s",
    " ^",
    " a",
    "<|endoftext|>",
    "  ",
]


def encode_texts(encoder, texts, end_id=None):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], end_id)
    return [ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]


@pytest.fixture(scope="module")
def encoders(byte_tokenizer, word_tokenizer):
    return {
        BYTE_LEVEL_VOCAB_FILE: WordEncoder(byte_tokenizer.definition),
        WORD_LEVEL_VOCAB_FILE: WordEncoder(word_tokenizer.definition),
    }


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    for vocab_file, encoder in encoders.items():
        assert encoder.by_word
        assert encode_texts(encoder, texts, end_id=2) == [
            library_ids(vocab_file, text) + [2] for text in texts
        ]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(word_encoder, "MAX_REMEMBERED_BYTES", 2_000)
    for text in (generate_text(3_000, seed) for seed in range(3)):
        assert encode_texts(encoders[BYTE_LEVEL_VOCAB_FILE], [text]) == [
            library_ids(BYTE_LEVEL_VOCAB_FILE, text)
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    definition = json.loads(byte_tokenizer.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = WordEncoder(json.dumps(definition))
    assert not encoder.by_word
    assert encode_texts(encoder, ["one\ntwo three"]) == [
        library_ids(BYTE_LEVEL_VOCAB_FILE, " one\ntwo three")
    ]
