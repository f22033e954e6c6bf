import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from loadbay.llm import pfor
from loadbay.llm.token_files import (
    TokenFile,
    read_token_files,
    stored_token_digests,
    write_token_files,
)
from loadbay.llm.tokens import BYTE_LEVEL_VOCAB_FILE
from loadbay.session import using_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    serialize_token_ids,
    library_ids,
    generate_text,
)
from tests.support import assert_rows, collect_rows


@settings(deadline=None)
@given(
    values=st.lists(
        st.integers(0, 2**32 - 1) | st.integers(1000, 1007), min_size=1, max_size=400
    ),
    percentile=st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_blocks_round_trip(values, percentile):
    decoded = pfor.decode(*pfor.encode(np.array(values, "<u4"), percentile))
    assert decoded[: len(values)].tolist() == values


def test_pfor_subtracts_block_minimum_and_patches_outliers():
    values = np.arange(128, dtype="<u4") % 8 + 1_000_000
    values[[5, 77]] = 2**32 - 1
    words, _ = pfor.encode(values)
    assert words[0] == 1_000_000
    assert tuple(words[1:2].tobytes()) == (3, 29, 2, 0)
    assert len(words) == 2 + 128 * 3 // 32 + 3
    assert len(pfor.encode(np.full(128, 7, "<u4"))[0]) == 2


def hash_text(text):
    return int.from_bytes(xxhash.xxh64_digest((text or "").encode(), 42), signed=True)


def build_expected_token_stream(texts):
    """Return (doc_id, start offset, token IDs) for each document, in stream order."""
    sorted_docs = sorted(
        texts, key=lambda doc: (doc[0] is not None, doc[0] or 0, hash_text(doc[1]))
    )
    ids = [library_ids(BYTE_LEVEL_VOCAB_FILE, text) + [2] for _, text in sorted_docs]
    return list(
        zip(
            (doc_id for doc_id, _ in sorted_docs),
            itertools.accumulate(map(len, ids), initial=0),
            ids,
        )
    )


def test_stored_token_digests_of_edge_case_documents(spark, odd_corpus):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        for doc_id, start, ids in build_expected_token_stream(EDGE_CASE_TEXTS)
    ]
    assert_rows(stored_token_digests(spark, odd_corpus), expected)


def test_token_files_form_contiguous_stream_with_random_access(
    spark, byte_tokenizer, tmp_path
):
    texts = [
        (doc_id * 37 % 101, generate_text(doc_id * 3, doc_id)) for doc_id in range(101)
    ]
    docs_df = create_documents_df(
        spark, texts, clashing=["start", "ids", "file", "place"]
    ).repartition(3)
    small_batch_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with using_settings(spark, small_batch_settings):
        write_token_files(docs_df, str(tmp_path), byte_tokenizer, file_tokens=2_000)
    stream = build_expected_token_stream(texts)
    assert_rows(
        read_token_files(spark, str(tmp_path)),
        [(doc_id, start, serialize_token_ids(ids)) for doc_id, start, ids in stream],
    )

    files = sorted(tmp_path.glob("*.pfor"))
    assert len(files) > 8 and {
        path.name for path in tmp_path.iterdir() if path not in files
    } == {"manifest"}
    with pa.OSFile(str(files[0])) as file:
        assert (
            TokenFile(file).tokens(250, 517).tolist()
            == [token_id for _, _, ids in stream for token_id in ids][250:517]
        )
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(files[0].read_bytes()[:-3]))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path), byte_tokenizer)


def test_skewed_doc_id_is_written_by_multiple_tasks(spark, byte_tokenizer, tmp_path):
    texts = [
        (None, f"{generate_text(20, 0)} {generate_text(5, seed)}")
        for seed in range(200)
    ]
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            create_documents_df(spark, texts), str(tmp_path), byte_tokenizer
        )
    assert (
        max(
            n
            for n, in collect_rows(
                spark.read.parquet(f"{tmp_path}/manifest").select("n_documents")
            )
        )
        < 50
    )
    assert_rows(
        read_token_files(spark, str(tmp_path)),
        [
            (None, start, serialize_token_ids(ids))
            for _, start, ids in build_expected_token_stream(texts)
        ],
    )


def test_empty_corpus(spark, byte_tokenizer, empty_corpus):
    assert collect_rows(stored_token_digests(spark, empty_corpus)) == []
