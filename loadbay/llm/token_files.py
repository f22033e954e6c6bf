"""Read and write a tokenized corpus as compressed binary files with random access.

A directory contains the token files and a Parquet `manifest` that lists them in order. Together they form one
token stream: all documents in ascending `doc_id`, each terminated by an end id. File layout (little-endian):

    blocks         patched frame-of-reference blocks (see `pfor`); documents may span blocks
    block index    int64 per block: its starting word offset; then the end offset of the last block
    documents      int64 per document: its doc_id
    boundaries     int64 per document: its starting token offset in this file; then the token count
    footer         int64 number of blocks, int64 number of documents, the eight bytes of `MAGIC`
"""

import itertools
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import storage
from loadbay.llm import pfor
from loadbay.llm.arrays import binary_array, bounded_ranges, text_ranges
from loadbay.llm.corpus import read_corpus_table, sanitize_text
from loadbay.llm.numbering import exclusive_prefix_sum
from loadbay.llm.tokens import BYTE_LEVEL_VOCAB_FILE, END_ID, Tokenizer, id_count
from loadbay.llm.word_encoder import ID_BYTES, ID_TYPE
from loadbay.operators.joins import without_size_estimate
from loadbay.session import qualify, new_scratch_path

MAGIC = b"LBPFOR01"
# Roll over to a new file at the next document batch boundary once a file has this many tokens.
FILE_TOKENS = 1 << 26
TOKEN_BATCH_SIZE = 1 << 16

_FOOTER_FORMAT = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_INDEX_TYPE = np.dtype("<i8")
_NULL_DOC_ID = np.iinfo(np.int64).min
_MANIFEST_SCHEMA = "place long, file string, n_documents long, n_tokens long"


class _DocumentBatch(NamedTuple):
    doc_ids: np.ndarray
    ids: np.ndarray
    boundaries: np.ndarray


class TokenFile:
    """Random-access reader for an open token file. Only its indexes are held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a token file, or one that was cut short")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_bytes = _INDEX_TYPE.itemsize * (n_blocks + 2 * n_documents + 2)
        index = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), _INDEX_TYPE
        )
        self._block_starts, self.doc_ids, self.boundaries = np.split(
            index, [n_blocks + 1, -n_documents - 1]
        )
        self._file = file

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        first_block, offset = divmod(start, pfor.BLOCK_VALUES)
        starts = self._block_starts[first_block : -(-stop // pfor.BLOCK_VALUES) + 1]
        data = self._file.read_at(
            pfor.WORD.itemsize * (starts[-1] - starts[0]),
            pfor.WORD.itemsize * starts[0],
        )
        return pfor.decode(np.frombuffer(data, pfor.WORD), starts[:-1] - starts[0])[
            offset : offset + stop - start
        ]


def _encode_file(
    doc_batches: Iterable[_DocumentBatch], file_tokens: int, percentile: float
) -> Iterator[bytes]:
    """Yield the bytes of one token file, consuming `doc_batches` until the file reaches `file_tokens` tokens."""
    block_starts, doc_ids, boundaries = [], [], []
    n_words = n_tokens = 0

    def encode_blocks(ids: np.ndarray) -> Iterator[bytes]:
        nonlocal n_words
        for start in range(0, len(ids), TOKEN_BATCH_SIZE):
            words, starts = pfor.encode(
                ids[start : start + TOKEN_BATCH_SIZE], percentile
            )
            block_starts.append(starts + n_words)
            n_words += len(words)
            yield words.tobytes()

    buffer = np.empty(0, ID_TYPE)
    for batch in doc_batches:
        doc_ids.append(batch.doc_ids)
        boundaries.append(batch.boundaries[:-1] + n_tokens)
        n_tokens += len(batch.ids)
        buffer = np.concatenate([buffer, batch.ids])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % pfor.BLOCK_VALUES]
        )
        yield from encode_blocks(full_blocks)
        if n_tokens >= file_tokens:
            break
    yield from encode_blocks(buffer)
    yield np.concatenate(
        [*block_starts, [n_words], *doc_ids, *boundaries, [n_tokens]], dtype=_INDEX_TYPE
    ).tobytes()
    yield struct.pack(
        _FOOTER_FORMAT, sum(map(len, block_starts)), sum(map(len, doc_ids)), MAGIC
    )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer: Tokenizer,
    end_id: int = END_ID,
    percentile: float = pfor.WIDTH_PERCENTILE,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize `docs` and write them as token files to the new directory `output_dir`.

    Each task streams one `doc_id` range into its own files. A file is published only once it is complete,
    and the manifest only once all files are, so task retries are safe.

    Null or empty texts are stored as just the end id, and long texts are not truncated. Rows with a null
    `doc_id` sort first. Rows with the same id are all stored, ordered by text hash, which spreads a hot key
    across tasks. Empty input gives an empty manifest. Other columns are ignored.
    """
    output_dir, get_encoder = (
        qualify(docs.sparkSession, output_dir),
        tokenizer.for_tasks(),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_batches = (
            _DocumentBatch(
                batch["doc_id"][chunk].to_numpy(),
                *get_encoder().encode(batch["text"][chunk], end_id),
            )
            for batch in batches
            for chunk in text_ranges(batch["text"])
        )
        partition_id = TaskContext.get().partitionId()
        for file_index, first_batch in enumerate(doc_batches):
            file_name = f"tokens-{partition_id:06d}-{file_index:05d}.pfor"
            content = _encode_file(
                itertools.chain([first_batch], doc_batches), file_tokens, percentile
            )
            storage.write_file(f"{output_dir}/{file_name}", content, staging_dir)
            with storage.open_file(f"{output_dir}/{file_name}") as file:
                token_file = TokenFile(file)
            totals = {
                "n_documents": len(token_file.doc_ids),
                "n_tokens": token_file.boundaries[-1],
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "place": partition_id << 32 | file_index,
                        "file": file_name,
                        **totals,
                    }
                ]
            )

    texts = docs.select(
        F.coalesce("doc_id", F.lit(_NULL_DOC_ID)).alias("doc_id"),
        sanitize_text().alias("text"),
    )
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with storage.fresh_folder(output_dir, ".incoming-") as staging_dir:
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{output_dir}/manifest"
        )


def _read_document_batches(
    token_file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    for chunk in bounded_ranges(np.diff(token_file.boundaries), TOKEN_BATCH_SIZE):
        doc_ids = token_file.doc_ids[chunk]
        boundaries = token_file.boundaries[chunk.start : chunk.stop + 1]
        ids = token_file.tokens(boundaries[0], boundaries[-1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_DOC_ID),
                "start": boundaries[:-1] + file_start,
                "ids": binary_array(ids, ID_BYTES * (boundaries - boundaries[0])),
            }
        )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` offset in the global token stream, and token `ids`."""
    input_dir = qualify(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with storage.open_file(f"{input_dir}/{entry['file']}") as file:
                yield from _read_document_batches(TokenFile(file), entry["start"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    start, n_tokens = exclusive_prefix_sum(manifest, "place", F.col("n_tokens"))
    n_partitions = max(spark.sparkContext.defaultParallelism, n_tokens // FILE_TOKENS)
    files = manifest.select("file", start.alias("start")).repartition(n_partitions)
    return without_size_estimate(files).mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through token files and return each one's start offset, token count and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        Tokenizer(BYTE_LEVEL_VOCAB_FILE),
    )
    stored_docs = read_token_files(spark, output_dir)
    return stored_docs.select(
        "doc_id",
        "start",
        id_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
