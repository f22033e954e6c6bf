"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except
the last preserve their input columns, regardless of name, and all return no rows for empty input. Texts are
never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm import decontamination, near_duplicates, packing, pii, quality
from loadbay.llm.corpus import read_corpus_table, temp_column_name
from loadbay.llm.tokens import WORD_LEVEL_VOCAB_FILE, Tokenizer
from loadbay.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.3 on a quality classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as empty text. Duplicate rows get the same result, and a score of exactly 0.3 is kept.
    """
    return quality.filter_by_quality(
        docs, quality.fit_corpus_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each SimHash cluster (4-word shingles, Hamming distance at most 4).

    Null and empty texts form one cluster. Null ids sort last, and identical rows are deduplicated.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Null and empty texts are kept. Each row is checked on its own text, even if its id is null or duplicated.
    """
    return decontamination.decontaminate(
        docs,
        decontamination.find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update `n_chars`, if present, for changed texts.

    All rows are kept, including duplicates. Rows without PII, including null and empty texts, are unchanged.
    """
    model = pii.fit_pii_model(docs)
    if "n_chars" not in docs.columns:
        return pii.mask_pii(docs, model)
    original_hash_col = temp_column_name(docs)
    masked_df = pii.mask_pii(
        docs.withColumn(original_hash_col, F.xxhash64("text")), model
    )
    new_length = F.when(
        F.xxhash64("text") != F.col(original_hash_col),
        F.length("text").cast(docs.schema["n_chars"].dataType),
    )
    return masked_df.withColumn("n_chars", F.coalesce(new_length, "n_chars")).drop(
        original_hash_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into 4,096-token sequences, returning one row per chunk with its position and `ids`.

    Null or empty text yields only the EOS token. Rows with null ids and all duplicate rows are packed too.
    """
    return packing.pack_documents(docs, Tokenizer(WORD_LEVEL_VOCAB_FILE))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materialising each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
