"""Detect license notices using k-gram matching and diagonal voting.

Each document's word k-grams are hashed and joined to an index of template k-gram positions. A hit at document
position `d` and template position `t` votes for diagonal ``d - t``, the offset at which the template would
start. All hits from a verbatim notice fall on one diagonal, and each inserted or deleted word shifts later hits
to an adjacent one, so nearby diagonals are merged into bands. Each band is then verified word by word: its
hits must form a chain that advances in both texts and covers enough of the template and all its keywords.

Documents are scanned once against the index, which is broadcast if small enough. Only hits are shuffled, once.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.corpus import read_corpus_table, row_key
from loadbay.llm.license_templates import TEMPLATES, Template

# Listing separators individually lets the JVM use a lookup table, which is much faster than range checks.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]++"
)
GRAM_WORDS = 3
MIN_SCORE = 0.8
# Maximum gap between consecutive diagonals in a band, as a fraction of the template length.
DIAGONAL_TOLERANCE = 0.2
MAX_BROADCAST_GRAMS = 500_000

_CHAIN_SCHEMA = "struct<doc_end: long, template_end: long, n_words: long, n_keys: long>"


def _template_grams(templates: Sequence[Template]) -> pa.Table:
    """Return every template k-gram with its position. A template shorter than `GRAM_WORDS` yields a single gram."""
    grams = []
    for template_id, template in enumerate(templates):
        words, key_words = (
            re.findall(WORD_PATTERN, text.lower())
            for text in (template.text, template.key_words)
        )
        if not words or not set(key_words) <= set(words):
            raise ValueError(
                f"a template of {template.label!r} has no words, or lacks one of its key words"
            )
        k = min(GRAM_WORDS, len(words))
        metadata = {
            "number": template_id,
            "label": template.label,
            "base": template.base,
            "length": len(words),
            "k": k,
            "slack": 0 if template.base else int(DIAGONAL_TOLERANCE * len(words)),
            "n_keys": sum(word in key_words for word in words),
        }
        for start in range(len(words) - k + 1):
            gram = words[start : start + k]
            keyword_mask = sum(
                1 << bit for bit, word in enumerate(reversed(gram)) if word in key_words
            )
            grams.append(
                {
                    "template": metadata,
                    "template_at": start,
                    "gram": gram,
                    "keys": keyword_mask,
                }
            )
    return pa.Table.from_pylist(grams)


def _gram_hash(words: str, start: str, k: str, lengths: Sequence[int]) -> Column:
    """Hash `k` words from position `start`, unrolled for each possible length to avoid copying the array."""
    grams = {
        length: ", ".join(f"get({words}, {start} + {i})" for i in range(length))
        for length in lengths
    }
    cases = " ".join(
        f"WHEN {length} THEN xxhash64({length}, {gram})"
        for length, gram in grams.items()
    )
    return F.expr(f"CASE {k} {cases} END")


def _find_gram_hits(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return each document's k-gram hits, plus placeholder rows with a null `template` so no document is dropped."""
    gram_table = _template_grams(templates)
    lengths = sorted({len(gram) for gram in gram_table["gram"]})
    index = docs.sparkSession.createDataFrame(gram_table).withColumn(
        "hash", _gram_hash("gram", "0", "template.k", lengths)
    )

    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    positions = docs.select(row_key().alias("row"), words.alias("words")).selectExpr(
        "*", "explode(sequence(-1, size(words) - 1)) AS at"
    )
    grams = positions.withColumn("k", F.explode(F.lit(lengths)))
    grams = grams.withColumn("hash", _gram_hash("words", "at", "k", lengths))
    joined = grams.join(
        F.broadcast(index) if len(gram_table) <= MAX_BROADCAST_GRAMS else index,
        "hash",
        "left",
    )
    hits = joined.filter(
        "if(at < 0, true, gram IS NOT NULL AND gram = slice(words, at + 1, k))"
    )
    return hits.selectExpr(
        "row", "size(words) AS n_words", "template", "at", "template_at", "keys"
    )


def _group_hits_into_bands(hits: DataFrame) -> DataFrame:
    """Group `hits` on nearby diagonals into bands, each sorted by document position."""
    group_cols = ["row", "n_words", "template"]
    hit = F.expr(
        "struct(at + template.k AS doc_end, template_at + template.k AS template_end, keys)"
    )
    by_diagonal = hits.repartition("row").groupBy(
        *group_cols, F.expr("at - template_at AS diagonal")
    )
    diagonal_window = Window.partitionBy("row", "template.number").orderBy("diagonal")
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "template.slack"
    )
    diagonals = by_diagonal.agg(F.collect_set(hit).alias("hits")).withColumn(
        "opens_band", is_band_start
    )
    banded = diagonals.withColumn(
        "band", F.count_if("opens_band").over(diagonal_window)
    )
    return banded.groupBy(*group_cols, "band").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )


def _extend_chain(chain: Column, hit: Column) -> Column:
    """Extend the chain with the words of `hit` that lie past the chain's end in both the document and the template."""
    n_new_words = F.least(
        F.col("template.k"),
        hit.doc_end - chain.doc_end,
        hit.template_end - chain.template_end,
    )
    n_new_keywords = F.bit_count(
        hit["keys"] % F.call_function("shiftleft", F.lit(1), n_new_words.cast("int"))
    )
    extended = F.struct(
        hit.doc_end,
        hit.template_end,
        chain.n_words + n_new_words,
        chain.n_keys + n_new_keywords,
    )
    return F.when(n_new_words > 0, extended.cast(_CHAIN_SCHEMA)).otherwise(chain)


def _verify_bands(bands: DataFrame, min_score: float) -> DataFrame:
    """Return each band's matched `span`, or null if the band fails verification."""
    empty_chain = F.expr(f"CAST((0, 0, 0, 0) AS {_CHAIN_SCHEMA})")
    has_enough_hits = F.expr("size(hits) * template.k / template.length") >= min_score
    chained = bands.withColumn(
        "chain",
        F.when(has_enough_hits, F.aggregate("hits", empty_chain, _extend_chain)),
    )
    with_start = chained.withColumn(
        "first_word", F.expr("hits[0].doc_end - template.k")
    )
    score = F.expr(
        "chain.n_words / greatest(template.length, chain.doc_end - first_word)"
    )
    threshold = F.when(F.col("template.base"), 1).otherwise(min_score)
    is_match = F.expr("chain.n_keys = template.n_keys") & (score >= threshold)
    span = F.struct(
        "first_word",
        F.col("chain.doc_end").alias("end_word"),
        "template.label",
        "template.base",
        score.alias("score"),
    )
    return with_start.select("row", "n_words", F.when(is_match, span).alias("span"))


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep the highest-scoring match among overlapping notices, such as the GPL and LGPL notices."""
    span_window = Window.partitionBy("row", "span.base").orderBy("span")
    prev_max_end = F.max("span.end_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("is_clear", F.col("span.first_word") >= prev_max_end)
    grouped = flagged.withColumn("place", F.count_if("is_clear").over(span_window))
    rank_window = Window.partitionBy("row", "span.base", "place").orderBy(
        F.desc("span.score"), "span"
    )
    return grouped.withColumn("rank", F.row_number().over(rank_window)).filter(
        "span.base OR rank = 1"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and license `spans`, with spans sorted by start position.

    Each span has a `first_word` (0-based), `end_word` (exclusive), `label`, `base` phrase flag and `score`:
    the number of matched words divided by the span or template length, whichever is greater. Text is
    lowercased and split on non-alphanumeric ASCII characters.

    Null and empty texts have no words or spans, and long texts are not truncated. Null ids are kept.
    Duplicate rows yield one result. Ties between overlapping notices go to the earlier one. An empty
    table yields no rows, and other columns are ignored.
    """
    spans = _resolve_overlapping_spans(
        _verify_bands(
            _group_hits_into_bands(_find_gram_hits(docs, templates)), min_score
        )
    )
    doc_spans = spans.groupBy("row", "n_words").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return doc_spans.selectExpr("row.doc_id", "bigint(n_words) AS n_words", "spans")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions and labels, all matched labels, and best score (0 if no match)."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.expr("filter(spans, span -> span.base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "nvl(array_max(spans.score), 0D) AS score",
    )
