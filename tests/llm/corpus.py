"""Small test corpora. All texts, names, addresses and keys in this folder are synthetic."""

import functools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "embeddings": "vec_id long, embedding array<float>",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sto",
    "vé",
    "zu",
    "pha",
    "ting",
    "dor",
    "ül",
]
_SHORT_WORDS = ["the", "of", "and", "a", "to", "in"]


def words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    sampled_words = words(n_words, seed)
    sentences = (
        " ".join(sampled_words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
    return "".join(
        sentence + " \n"[index % 4 == 3] for index, sentence in enumerate(sentences)
    ).rstrip()


# Covers null, empty and very long texts; null, extreme and duplicate ids; a duplicate row; and duplicate texts across ids.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "One"),
    (5, "Zwei  Wörter\u00a0 \n\n東京 🙂 <|endoftext|> it's\u3000 e\u0301 \u0301x  "),
    (6, generate_text(60_000, 6)),
    (7, generate_text(80, 7)),
    (7, generate_text(80, 7)),
    (8, generate_text(80, 7)),
    (9, generate_text(50, 9)),
    (9, generate_text(70, 10)),
    (None, generate_text(40, 11)),
    (None, generate_text(45, 12)),
    (-5, generate_text(30, 13)),
    (2**63 - 1, generate_text(300, 14)),
]


def make_document(doc_id, text) -> tuple:
    """Build a row of the documents table. If `text` is None, every column except the id is null."""
    return (
        (doc_id, None, None, None, None)
        if text is None
        else (doc_id, text, "en", "web", len(text))
    )


def create_documents_df(spark, texts, clashing=()):
    """Create a documents DataFrame from (doc_id, text) pairs, with an extra column for each name in `clashing`."""
    schema = ", ".join([DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in clashing)])
    return create_df(
        spark, [(*make_document(*pair), *clashing) for pair in texts], schema
    )


def write_corpus(folder: Path, texts=(), **tables) -> str:
    """Write (doc_id, text) documents and the given tables to `folder` and return its path. Other tables are empty."""
    tables.setdefault("documents", [make_document(*pair) for pair in texts])
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def get_vocabulary_path(vocab_file: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"]) / vocab_file


@functools.cache
def _load_reference_tokenizer(vocab_file: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(get_vocabulary_path(vocab_file)))


@functools.cache
def library_ids(vocab_file: str, text: str | None) -> list[int]:
    """Return reference token ids by encoding the full text with the `tokenizers` library."""
    return (
        _load_reference_tokenizer(vocab_file)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def serialize_token_ids(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()
