import random
import zlib
from collections import Counter, defaultdict

import pytest

from loadbay.llm import packing
from loadbay.llm.packing import SequenceLimits
from loadbay.llm.tokens import BYTE_LEVEL_VOCAB_FILE, WORD_LEVEL_VOCAB_FILE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    serialize_token_ids,
    library_ids,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows, create_df, collect_rows

EXAMPLES_SCHEMA = "doc_id long, ids binary, loss_mask binary"


def example(doc_id, n_prompt, n_response):
    return (
        doc_id,
        serialize_token_ids(range(doc_id, doc_id + n_prompt + n_response)),
        bytes(n_prompt) + b"\1" * n_response,
    )


def validate_and_collect_sequences(pieces, limits):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert (
            sum(piece.length for piece in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
    return list(sequences.values())


def test_packs_instruction_examples_within_limits_without_splitting(spark):
    rng = random.Random(3)
    limits = SequenceLimits(tokens=512, segments=6, loss_tokens=200)
    rows = [
        example(doc_id, rng.randint(0, 150), rng.randint(1, 90))
        for doc_id in range(2_500)
    ]
    examples_df = create_df(spark, rows, EXAMPLES_SCHEMA)
    pieces = packing.pack(examples_df, limits).collect()
    sequences = validate_and_collect_sequences(pieces, limits)

    assert (
        sorted((piece.doc_id, piece.ids, piece.loss_mask) for piece in pieces) == rows
    )
    assert all(
        sum(sum(piece.loss_mask) for piece in sequence) <= limits.loss_tokens
        for sequence in sequences
    )
    totals = (
        sum(piece.length for piece in pieces),
        len(pieces),
        sum(piece.loss_tokens for piece in pieces),
    )
    assert len(sequences) < 1.1 * max(
        total / limit for total, limit in zip(totals, limits)
    )
    assert sorted(packing.pack(examples_df.repartition(5), limits).collect()) == sorted(
        pieces
    )


def test_dot_product_heuristic_pairs_complementary_examples(spark):
    rows = [example(1, 45, 5), example(2, 45, 5), example(3, 5, 45), example(4, 5, 45)]
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    sequences = validate_and_collect_sequences(
        packing.pack(create_df(spark, rows, EXAMPLES_SCHEMA), limits).collect(), limits
    )
    assert [sum(piece.loss_tokens for piece in sequence) for sequence in sequences] == [
        50,
        50,
    ]


def test_splits_oversized_examples_and_drops_empty_examples(spark):
    examples_df = create_df(
        spark, [example(1, 13, 9), (2, None, None), (3, b"", b"")], EXAMPLES_SCHEMA
    )
    pieces_df = packing.pack(
        examples_df, SequenceLimits(tokens=10, segments=1, loss_tokens=4)
    )
    assert_rows(
        pieces_df.select("start", "length", "loss_tokens"),
        [(0, 10, 0), (10, 7, 4), (17, 4, 4), (21, 1, 1)],
    )
    with pytest.raises(ValueError, match="positive"):
        packing.pack(examples_df, SequenceLimits(loss_tokens=0))


def test_assembled_loss_mask_excludes_prompt_tokens(spark, byte_tokenizer):
    # Synthetic prompt/response data.
    rows = [(1, "Name a colour.", " Blue."), (2, None, None)]
    instructions_df = create_df(
        spark, rows, "doc_id long, prompt string, response string"
    )
    prompt_ids = library_ids(BYTE_LEVEL_VOCAB_FILE, "Name a colour.")
    response_ids = library_ids(BYTE_LEVEL_VOCAB_FILE, " Blue.") + [2]
    sequences_df = packing.assemble_sequences(
        packing.pack(
            packing.build_instruction_examples(instructions_df, byte_tokenizer)
        )
    )
    loss_mask = bytes(len(prompt_ids)) + b"\1" * (len(response_ids) + 1)
    assert_rows(
        sequences_df,
        [
            (
                0,
                [len(prompt_ids + response_ids), 1],
                serialize_token_ids([*prompt_ids, *response_ids, 2]),
                loss_mask,
            )
        ],
    )


def test_packs_each_token_of_edge_case_documents_exactly_once(spark, word_tokenizer):
    docs_df = create_documents_df(
        spark, EDGE_CASE_TEXTS, clashing=["ids", "pool", "start", "loss_mask"]
    )
    pieces = packing.pack_documents(docs_df, word_tokenizer).collect()
    validate_and_collect_sequences(pieces, SequenceLimits())
    packed_tokens = Counter(
        (
            piece.doc_id,
            piece.doc_tokens,
            piece.start + offset,
            piece.ids[4 * offset : 4 * offset + 4],
        )
        for piece in pieces
        for offset in range(piece.length)
    )
    tokenized_docs = [
        (doc_id, library_ids(WORD_LEVEL_VOCAB_FILE, text) + [2])
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), offset, token_id.to_bytes(4, "little"))
        for doc_id, ids in tokenized_docs
        for offset, token_id in enumerate(ids)
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_padding_is_low_for_duplicates_over_half_the_sequence_length(
    spark, word_tokenizer, tmp_path
):
    text = generate_text(900, 1)
    assert 2_100 < len(library_ids(WORD_LEVEL_VOCAB_FILE, text)) < 3_500
    data_dir = write_corpus(tmp_path, [(doc_id, text) for doc_id in range(300)])
    pieces = packing.packed_document_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) > 0.99 * 4_096 * len(
        validate_and_collect_sequences(pieces, SequenceLimits())
    )


@pytest.mark.parametrize("doc_id", ["7L", "bigint(NULL)"])
def test_identical_rows_are_distributed_evenly_across_pools(spark, doc_id):
    n_rows = 4 * packing.POOL_EXAMPLES
    examples_df = spark.range(n_rows, numPartitions=4).selectExpr(
        f"{doc_id} AS doc_id", "X'05000000' AS ids", "binary(NULL) AS loss_mask"
    )
    pool_counts_df = (
        packing.pack(examples_df)
        .selectExpr("shiftright(sequence_id, 32) AS pool")
        .groupBy("pool")
        .count()
    )
    assert_rows(pool_counts_df, [(pool, packing.POOL_EXAMPLES) for pool in range(4)])


def test_empty_corpus(spark, word_tokenizer, empty_corpus):
    assert collect_rows(packing.packed_document_pieces(spark, empty_corpus)) == []
