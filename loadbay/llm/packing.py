"""Pack examples into training sequences under multiple constraints (vector bin packing).

Each sequence has a limit on tokens, segments and loss tokens (those that contribute to the loss). The last limit
balances the gradient per sequence for instruction data, where prompts are masked. Each example is therefore a
three-dimensional demand vector. A sequence is filled greedily: of the examples that fit, pick the one whose
demand has the largest dot product with the remaining capacity. This favours loss-heavy examples when mostly loss
capacity remains, for instance. Each resource is weighted by its scarcity among the pending examples.

Examples are hash-partitioned into pools, which tasks pack independently, one bounded window at a time. This mixes
sources and duplicates, shuffles the token ids once, and gives the same sequences on any cluster. The exception is a
hot `doc_id` with more rows than a pool should hold: they may be identical, so they are salted by input partition id.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.llm.corpus import read_corpus_table, sanitize_text
from loadbay.llm.tokens import END_ID, WORD_LEVEL_VOCAB_FILE, Tokenizer, id_count
from loadbay.llm.word_encoder import ID_BYTES

POOL_EXAMPLES = 2_048
# A hot id accounts for more than this fraction of all rows, so there are fewer than 1,000 hot ids.
HOT_ID_SHARE = 0.001
WINDOW_EXAMPLES = 4_096
WINDOW_TOKENS = 1 << 22
# Documents are split to fill any gap larger than this, which keeps padding under one percent.
DOCUMENT_MAX_GAP = 32

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, loss_tokens long, sequence_id long, offset long,"
    " ids binary, loss_mask binary"
)


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 4_096
    segments: int = 256
    loss_tokens: int = 4_096


class _Example(NamedTuple):
    pool: int
    doc_id: int | None
    ids: bytes
    loss_mask: bytes | None


class _Piece(NamedTuple):
    example: _Example
    start: int
    stop: int

    @property
    def loss_mask(self) -> bytes | None:
        return self.example.loss_mask and self.example.loss_mask[self.start : self.stop]

    @property
    def demand(self) -> tuple[int, int, int]:
        """The tokens, segments and loss tokens this piece counts against the `SequenceLimits`."""
        length = self.stop - self.start
        return (
            length,
            1,
            length - (self.example.loss_mask or b"").count(0, self.start, self.stop),
        )

    def split(self, max_tokens: int, max_loss_tokens: int) -> tuple["_Piece", "_Piece"]:
        """Return the longest prefix within both limits, and the remainder. Either may be empty."""
        head = self._replace(stop=min(self.stop, self.start + max_tokens))
        if head.loss_mask:
            cumulative_loss_tokens = np.cumsum(
                np.frombuffer(head.loss_mask, np.uint8) > 0
            )
            split_index = self.start + int(
                np.searchsorted(cumulative_loss_tokens, max_loss_tokens, side="right")
            )
        else:
            split_index = min(head.stop, self.start + max_loss_tokens)
        return self._replace(stop=split_index), self._replace(start=split_index)


def _iter_windows(
    examples: Iterable[_Example], limits: SequenceLimits
) -> Iterator[list[_Piece]]:
    """Yield bounded windows of pieces that each fit an empty sequence. Only oversized examples are split."""
    window, n_tokens = [], 0
    for example in examples:
        remainder = _Piece(example, 0, len(example.ids) // ID_BYTES)
        if example.loss_mask is not None and len(example.loss_mask) != remainder.stop:
            raise ValueError(
                f"the loss mask of example {example.doc_id} does not have one byte per id"
            )
        while remainder.start < remainder.stop:
            piece, remainder = remainder.split(limits.tokens, limits.loss_tokens)
            window.append(piece)
            n_tokens += piece.stop - piece.start
            if n_tokens >= WINDOW_TOKENS or len(window) == WINDOW_EXAMPLES:
                yield window
                window, n_tokens = [], 0
    if window:
        yield window


def _fill_sequences(
    pieces: list[_Piece], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[_Piece]]:
    """Pack all `pieces` using the dot-product heuristic, yielding one sequence at a time."""
    capacity = np.array(limits, float)
    demands = np.array([piece.demand for piece in pieces], float).T.copy()
    resource_weights = demands.sum(axis=1) / capacity
    pending = np.ones(len(pieces), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1] and pending.any():
            scores = (resource_weights * remaining / capacity**2) @ demands
            fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            if fits.any():
                best = np.argmax(scores * fits)
                piece, pending[best] = pieces[best], False
            elif max_gap is not None and min(remaining[0], remaining[2]) > max_gap:
                best = np.argmax(scores * pending)
                piece, pieces[best] = pieces[best].split(
                    int(remaining[0]), int(remaining[2])
                )
                demands[:, best] = pieces[best].demand
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand
        yield sequence


def _piece_rows(sequence: list[_Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        (length, _, loss_tokens), (_, doc_id, all_ids, _) = piece.demand, piece.example
        ids = all_ids[ID_BYTES * piece.start : ID_BYTES * piece.stop]
        doc_tokens = len(all_ids) // ID_BYTES
        yield doc_id, piece.start, length, doc_tokens, loss_tokens, sequence_id, offset, ids, piece.loss_mask
        offset += length


def _assign_pools(examples: DataFrame, row_hash: Column) -> tuple[Column, int]:
    """Return a pool id column based on `row_hash`, and the number of pools. Only `doc_id` is scanned here."""
    n_examples = examples.count()
    id_hash = F.xxhash64("doc_id")
    n_pools = max(math.ceil(n_examples / POOL_EXAMPLES), 1)
    hot_keys_df = (
        examples.groupBy(id_hash)
        .count()
        .where(F.col("count") > max(HOT_ID_SHARE * n_examples, POOL_EXAMPLES))
    )
    pool = F.pmod(row_hash, F.lit(n_pools))
    if hot_keys := [row[0] for row in hot_keys_df.collect()]:
        pool = (
            pool + F.when(id_hash.isin(hot_keys), F.spark_partition_id()).otherwise(0)
        ) % n_pools
    return pool.cast("int"), n_pools


def pack(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    max_gap: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Pack `examples` with columns `doc_id`, `ids` and `loss_mask` into training sequences.

    The mask has one byte per token, where 0 excludes it from the loss. A null mask includes every token.

    Returns one row per piece: its `start` and `length` within an example of `doc_tokens` tokens, its
    `loss_tokens`, its `sequence_id` and `offset` in that sequence, and its slice of `ids` and `loss_mask`.
    An example is split only if it exceeds a limit on its own or, if `max_gap` is set, to fill a larger gap.

    Every token belongs to exactly one piece, regardless of example length. Examples with null or empty `ids`
    are dropped, null `doc_id` values and duplicate rows are kept, and ties are broken by a seeded hash. Empty
    input returns no rows. Other columns are ignored.
    """
    if min(limits) < 1:
        raise ValueError(f"every limit must be positive: {limits}")
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _Example(*(value.as_py() for value in row))
            for batch in batches
            for row in zip(*batch.columns)
        )
        for pool, pool_examples in itertools.groupby(
            rows, lambda example: example.pool
        ):
            sequence_ids = itertools.count(pool << 32)
            for window in _iter_windows(pool_examples, limits):
                sequences_with_ids = zip(
                    _fill_sequences(window, limits, max_gap), sequence_ids
                )
                pieces = itertools.chain.from_iterable(
                    itertools.starmap(_piece_rows, sequences_with_ids)
                )
                yield pa.record_batch(
                    [list(column) for column in zip(*pieces)], schema=schema
                )

    row_hash = F.xxhash64(F.lit(seed), "doc_id", "ids", "loss_mask")
    ids = F.coalesce("ids", F.lit(b""))
    pool, n_pools = _assign_pools(examples, row_hash)
    n_tasks = min(
        n_pools, int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pooled_df = examples.select(
        pool.alias("pool"), "doc_id", ids.alias("ids"), "loss_mask"
    )
    return (
        pooled_df.repartitionById(n_tasks, "pool")
        .sortWithinPartitions("pool", row_hash)
        .mapInArrow(pack_pools, _PIECE_SCHEMA)
    )


def build_document_examples(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int = END_ID
) -> DataFrame:
    """Build examples in which every token contributes to the loss. Null or empty text yields only the end id."""
    ids = tokenizer.ids(sanitize_text(), end_id)
    return docs.select(
        "doc_id", ids.alias("ids"), F.lit(None).cast("binary").alias("loss_mask")
    )


def build_instruction_examples(
    df: DataFrame, tokenizer: Tokenizer, end_id: int = END_ID
) -> DataFrame:
    """Build examples from `doc_id`, `prompt` and `response`, treating null text as empty.

    Only the response and the end id contribute to the loss.
    """
    prompt = tokenizer.ids(sanitize_text("prompt"), None)
    response = tokenizer.ids(sanitize_text("response"), end_id)
    encoded_df = df.select("doc_id", prompt.alias("prompt"), response.alias("response"))
    mask = F.concat(
        F.repeat(F.lit("\0"), id_count("prompt")),
        F.repeat(F.lit("\1"), id_count("response")),
    )
    return encoded_df.select(
        "doc_id",
        F.concat("prompt", "response").alias("ids"),
        mask.cast("binary").alias("loss_mask"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine `pack` output into one unpadded row per sequence: `sequence_id`, `segment_lengths`, `ids`, `loss_mask`."""
    mask = F.coalesce("loss_mask", F.repeat(F.lit("\1"), "length").cast("binary"))
    piece = F.struct("offset", "length", "ids", mask.alias("loss_mask"))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    concatenated_columns = (
        F.aggregate(
            f"pieces.{name}", F.lit(b""), lambda acc, part: F.concat(acc, part)
        ).alias(name)
        for name in ("ids", "loss_mask")
    )
    return sequences_df.select(
        "sequence_id",
        F.col("pieces.length").alias("segment_lengths"),
        *concatenated_columns,
    )


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Tokenize and pack documents, adding an `ids_crc32` checksum of each piece's token ids."""
    pieces = pack(build_document_examples(docs, tokenizer), limits, DOCUMENT_MAX_GAP)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece after packing into 4,096-token sequences."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        Tokenizer(WORD_LEVEL_VOCAB_FILE),
    ).drop("ids")
