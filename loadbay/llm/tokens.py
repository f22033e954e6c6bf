"""Tokenize text columns with a `tokenizers` vocabulary.

Token ids are packed into one binary value per text, four little-endian bytes each, so Spark can count, slice
and checksum them without a Python UDF.
"""

import hashlib
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.arrays import binary_array, map_texts
from loadbay.llm.word_encoder import ID_BYTES, WordEncoder

END_ID = 2
BYTE_LEVEL_VOCAB_FILE = "byte_bpe_50k.json"
WORD_LEVEL_VOCAB_FILE = "word_bpe_49k.json"


class Tokenizer:
    """A tokenizer whose vocabulary file is read once on the driver, so executors need no local copy.

    Its `version` combines the file name with a content hash.
    """

    def __init__(
        self, file: str | os.PathLike, folder: str | os.PathLike | None = None
    ):
        """Load `file`, resolving a relative path against `folder` (default: $TOKENIZER_DIR)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / file
        self.definition = path.read_text(encoding="utf-8")
        self.version = (
            f"{path.stem}@{hashlib.sha256(self.definition.encode()).hexdigest()[:8]}"
        )

    def for_tasks(self) -> Callable[[], WordEncoder]:
        """Return a function that lazily creates one encoder per Python worker and reuses it across tasks.

        Only the vocabulary definition is broadcast.
        """
        broadcast = SparkSession.active().sparkContext.broadcast(
            {"definition": self.definition}
        )

        def get_encoder() -> WordEncoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = WordEncoder(broadcast.value["definition"])
            return broadcast.value["encoder"]

        return get_encoder

    def ids(self, text: Column, end_id: int | None = END_ID) -> Column:
        """Encode non-null text as packed token ids, appending `end_id` if set. No other special tokens are added."""
        get_encoder = self.for_tasks()

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids, offsets = get_encoder().encode(texts, end_id)
            return binary_array(ids, offsets * ID_BYTES)

        return map_texts(text, encode_batch, "binary")


def token_counts(text: Column, tokenizers: Sequence[Tokenizer]) -> Column:
    """Count the tokens in non-null text for each tokenizer, running all of them in the same Python worker."""
    getters = [tokenizer.for_tasks() for tokenizer in tokenizers]

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(
                np.column_stack(
                    [np.diff(get_encoder().encode(texts)[1]) for get_encoder in getters]
                )
            )
        )

    return map_texts(text, count_batch, "array<long>")


def id_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.octet_length(ids) / ID_BYTES).cast("long")
