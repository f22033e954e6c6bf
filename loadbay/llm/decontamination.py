"""Detect benchmark contamination in documents using only built-in Spark functions.

1. Compute a 64-bit SimHash for each sliding window of words in every document. An item's window size is small
   enough that any span meeting the similarity threshold contains at least one of its windows unchanged.
2. Use multi-index hashing to find every item window within Hamming distance `radius`. Fingerprints are split
   into `BLOCKS` blocks. Two fingerprints within `radius` bits differ by at most ``radius // BLOCKS`` bits in
   some block, so the index stores every such variant of each block of each item window.
3. Verify every item-sized span around a candidate window by its exact weighted shingle overlap with the item.

All three steps run in the scan stage against size-bounded broadcast tables, so only matches are shuffled.
Text is tokenized into lowercase runs of letters and digits; punctuation and whitespace are ignored.
"""

import itertools
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.corpus import read_corpus_table, row_key, temp_column_name
from loadbay.llm.numbering import exclusive_prefix_sum
from loadbay.operators.columns import with_column_no_pushdown, union_all
from loadbay.operators.joins import skew_join
from loadbay.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
HAMMING_RADIUS = 7
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
# Maps window size (in words) to stride. Each item uses the largest size for which at least one window falls entirely
# within a run of `_min_common_run_length` words at any document offset. The item's windows are indexed at every
# offset, so a qualifying copy is always a candidate. Sizes are odd to avoid ties in the per-bit majority vote.
# The JVM would not compile the generated code for larger windows. Verification always uses the whole item.
WINDOW_STRIDES = {
    1: 1,
    3: 1,
    5: 1,
    7: 2,
    11: 4,
    15: 5,
    19: 5,
    23: 6,
    31: 6,
    39: 8,
    47: 8,
    55: 8,
    63: 10,
}
# Maximum index entries to broadcast per pass over the documents. Larger benchmarks take multiple passes.
MAX_INDEX_ENTRIES = 16_000_000

_WIDE_LAYER_THRESHOLD = 30


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def _shingle_starts(shingle_words: Column | int) -> Column:
    """Return the 1-based start of each shingle in `words`. Text shorter than a shingle yields a single shingle."""
    return F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )


def _shingle_at(start: Column, shingle_words: Column | int) -> Column:
    return F.array_join(F.slice("words", start, shingle_words), " ")


def _shingles(shingle_words: int) -> Column:
    return F.transform(
        _shingle_starts(shingle_words), lambda start: _shingle_at(start, shingle_words)
    )


def _with_majority_fingerprint(
    rows: DataFrame, keep_cols: Sequence[str], votes: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` plus a `fingerprint` column holding the bitwise majority of an odd number of `votes`.

    Carry-save adders count all 64 bit positions in parallel. A constant bias raises the threshold to a power of
    two, so the majority is the most significant bit of the count. Each adder layer is one projection, and together
    they cost a few hundred machine operations per row. A generator after each wide layer forces Spark codegen to
    start a new method, because the JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    top_digit = (len(votes) // 2).bit_length()
    bias = (1 << top_digit) - (len(votes) // 2 + 1)
    terms = [(0, vote) for vote in votes] + [
        (digit, "-1L") for digit in range(top_digit) if bias >> digit & 1
    ]
    for layer in itertools.count():
        cols_by_digit = defaultdict(list)
        for i, (digit, _) in enumerate(terms):
            cols_by_digit[digit].append(f"bits_{layer}_{i}")
        rows = rows.selectExpr(
            *keep_cols,
            *(f"{term} AS bits_{layer}_{i}" for i, (_, term) in enumerate(terms)),
        )
        if len(terms) > _WIDE_LAYER_THRESHOLD:
            rows = with_column_no_pushdown(rows, "new_method", F.lit(0))
        if min(cols_by_digit) == top_digit:
            return rows.selectExpr(
                *keep_cols, f"{' | '.join(cols_by_digit[top_digit])} AS fingerprint"
            )
        terms = [(top_digit, name) for name in cols_by_digit.pop(top_digit, ())]
        for digit, names in cols_by_digit.items():
            terms += _build_adder_layer(
                digit, names, is_final=digit == min(cols_by_digit) and len(names) <= 3
            )


def _build_adder_layer(
    digit: int, names: list[str], is_final: bool
) -> list[tuple[int, str]]:
    """Build one adder layer over columns of equal weight. A digit's final layer emits only the carry."""
    terms = []
    for group in (names[start : start + 3] for start in range(0, len(names), 3)):
        if len(group) == 3:
            terms.append(
                (digit + 1, "({0} & {1}) | ({2} & ({0} | {1}))".format(*group))
            )
        if is_final and len(group) == 2:
            terms.append((digit + 1, " & ".join(group)))
        if not is_final:
            terms += (
                [(digit, " ^ ".join(group))]
                if len(group) == 3
                else [(digit, name) for name in group]
            )
    return terms


def window_fingerprints(windows: DataFrame, max_size: int) -> DataFrame:
    """Replace the word `hashes` with the SimHash `fingerprint` of the `size` words starting at position `at`.

    Sizes must be odd and at most `max_size`. Smaller windows are padded with votes that cancel out.
    """
    keep_cols = windows.drop("hashes").columns
    padding = ", ".join(["0L, -1L"] * (max_size // 2 + 1))
    padded = windows.selectExpr(
        *keep_cols, f"concat(slice(hashes, at + 1, size), array({padding})) AS votes"
    )
    return _with_majority_fingerprint(
        padded, keep_cols, [f"coalesce(get(votes, {i}), 0L)" for i in range(max_size)]
    )


def _block_bits(value: str, block: str | int) -> str:
    return (
        f"shiftrightunsigned({value}, {block} * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}"
    )


def _explode_block_keys(rows: DataFrame) -> DataFrame:
    """Explode each `fingerprint` into one row per block, with a join `key` of window size, block index and bits."""
    bits = _block_bits("fingerprint", "block")
    blocks = rows.withColumn("block", F.explode(F.lit(list(range(BLOCKS)))))
    return blocks.withColumn(
        "key", F.expr(f"shiftleft(size * {BLOCKS} + block, {BLOCK_BITS}) | ({bits})")
    )


def _bit_flip_masks(radius: int) -> list[int]:
    flips = (
        itertools.combinations(range(BLOCK_BITS), n_bits)
        for n_bits in range(radius // BLOCKS + 1)
    )
    return [
        sum(1 << bit for bit in bits) for bits in itertools.chain.from_iterable(flips)
    ]


def join_within_radius(probes: DataFrame, indexed: DataFrame, radius: int) -> DataFrame:
    """Join each probe to every `indexed` fingerprint of the same `size` within `radius` bits, as `neighbour`.

    Each pair is emitted only for its first matching block. The index is broadcast, so the caller must bound its size.
    """
    entries = _explode_block_keys(indexed.select("size", "fingerprint"))
    variants = entries.withColumn("flips", F.explode(F.lit(_bit_flip_masks(radius))))
    index = variants.groupBy(F.expr("key ^ flips AS key")).agg(
        F.collect_set("fingerprint").alias("neighbours")
    )
    candidates = _explode_block_keys(probes).join(F.broadcast(index), "key")
    pairs = candidates.withColumn("neighbour", F.explode("neighbours"))
    matches = pairs.filter(f"bit_count(fingerprint ^ neighbour) <= {radius:d}")
    for earlier_block in range(BLOCKS - 1):
        diff_bits = _block_bits("fingerprint ^ neighbour", earlier_block)
        matches = matches.filter(
            f"block <= {earlier_block} OR bit_count({diff_bits}) > {radius // BLOCKS}"
        )
    return matches.select(*probes.columns, "neighbour")


def _min_common_run_length(shingle_words: int, min_similarity: float) -> Column:
    """Return a lower bound on the longest run of words an item shares with any span that meets `min_similarity`.

    The span has as many shingle positions as the item. Even with the highest-weighted `shingles`, `min_matches`
    positions must match, leaving only the rest to separate contiguous runs. A gap takes ``shingle_words - 1``
    positions, or fewer if runs can overlap in a phrase that the item repeats. This bounds the number of runs, and
    the longest run is at least as long as their mean.
    """

    def accumulate_until_threshold(acc: Column, weight: Column) -> Column:
        updated = F.struct(
            (acc.weight + weight).alias("weight"), (acc.n + 1).alias("n")
        )
        return F.when(
            acc.weight / F.col("item_weight") < min_similarity, updated
        ).otherwise(acc)

    initial = F.expr("(0L AS weight, 0 AS n)")
    min_matches = F.aggregate(
        F.sort_array("shingles.weight", asc=False),
        initial,
        accumulate_until_threshold,
        lambda acc: acc.n,
    )
    ngram_arrays = map(_shingles, range(1, shingle_words))
    min_gap = sum(
        ((F.array_distinct(ngrams) == ngrams).cast("int") for ngrams in ngram_arrays),
        F.lit(0),
    )
    max_runs = (
        F.floor(
            F.try_divide(F.size("words") - F.col("width") + 1 - min_matches, min_gap)
        )
        + 1
    )
    return F.greatest(F.ceil(min_matches / max_runs), F.lit(1)) + F.col("width") - 1


def _prepare_benchmark_items(
    benchmark: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Return each item with its `words`, its window `size` and its weighted `shingles` of `width` words.

    Shingles are IDF-weighted, so boilerplate such as a shared instruction contributes little. Weights are
    integers, so sums do not depend on aggregation order.
    """
    tokenized = (
        benchmark.select("item_id", _words().alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )
    width = F.least(F.size("words"), F.lit(shingle_words))
    items = tokenized.withColumns(
        {"item": F.xxhash64("item_id", "words"), "width": width}
    )
    exploded = items.select(
        "item", F.posexplode(_shingles(shingle_words)).alias("item_at", "shingle")
    )
    shingles = exploded.groupBy("item", "shingle").agg(
        F.min("item_at").alias("item_at")
    )
    idf = F.ceil(1000 * F.log1p(benchmark.count() / F.count("*")))
    weighted_shingles = skew_join(
        shingles, shingles.groupBy("shingle").agg(idf.alias("weight")), ["shingle"]
    )
    weights = weighted_shingles.groupBy("item").agg(
        F.collect_list(F.struct("shingle", "item_at", "weight")).alias("shingles"),
        F.sum("weight").alias("item_weight"),
    )
    weighted_items = with_column_no_pushdown(
        items.join(weights, "item"),
        "intact",
        _min_common_run_length(shingle_words, min_similarity),
    )
    sizes = (
        F.when(F.col("intact") >= size + stride - 1, size)
        for size, stride in WINDOW_STRIDES.items()
    )
    return weighted_items.withColumn("size", F.greatest(*sizes)).drop("intact")


def _batch_items(items: DataFrame, max_words: int) -> list[DataFrame]:
    """Split items into batches of at most `max_words` words plus one item, grouped by `size` to share windows."""
    if (items.agg(F.sum(F.size("words"))).first()[0] or 0) <= max_words:
        return [items]
    word_offset, n_words = exclusive_prefix_sum(
        items, "size", F.size("words"), F.col("item")
    )
    with_offsets = materialize(items.withColumn("start", word_offset))
    return [
        with_offsets.filter(F.col("start").between(i, i + max_words - 1))
        for i in range(0, n_words, max_words)
    ]


def _with_word_hashes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hashes", F.expr("transform(words, word -> xxhash64(word))"))


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Return a passage for each document window within `radius` bits of a window of an `item`.

    The passage's `words` begin at `start` and cover every item-sized span that contains the window. Common words
    cause many false positives, so windows whose leading words differ from the item window's are filtered out.
    This never drops the unchanged window that every leak contains.
    """
    sizes = items.agg(F.sort_array(F.collect_set("size"))).first()[0] or [1]
    prefix_hash = "xxhash64(slice(words, at + 1, least(size, width)))"
    item_starts = _with_word_hashes(items).selectExpr(
        "*", "explode(sequence(0, size(words) - size)) AS at"
    )
    item_windows = item_starts.selectExpr(
        "item",
        "size(words) AS n_words",
        "width",
        f"{prefix_hash} AS opening",
        "hashes",
        "size",
        "at",
    )
    indexed = materialize(window_fingerprints(item_windows, max(sizes)))

    size_strides = ", ".join(
        f"({size} AS size, {WINDOW_STRIDES[size]} AS stride)" for size in sizes
    )
    tokenized = _with_word_hashes(
        docs.select(row_key().alias("row"), _words().alias("words"))
    )
    starts = "explode(if(size <= size(hashes), sequence(0, size(hashes) - size, stride), array())) AS at"
    windows = tokenized.selectExpr("*", f"inline(array({size_strides}))").selectExpr(
        "row", "words", "hashes", "size", starts
    )
    candidates = join_within_radius(
        window_fingerprints(windows, max(sizes)), indexed, radius
    )

    item_lookup = indexed.selectExpr(
        "size", "fingerprint AS neighbour", "item", "n_words", "width", "opening"
    ).distinct()
    matches = candidates.join(F.broadcast(item_lookup), ["size", "neighbour"]).filter(
        f"opening = {prefix_hash}"
    )
    passages = matches.withColumn("start", F.expr("greatest(at + size - n_words, 0)"))
    passage_words = "slice(words, start + 1, at + n_words - start) AS words"
    return passages.selectExpr("row", "item", "width", "start", passage_words)


def _find_shared_shingles(passages: DataFrame, items: DataFrame) -> DataFrame:
    """Return each position `at` where a passage shares a shingle with its item.

    Matching runs in the scan stage, so only matches are shuffled.
    """
    n_positions = (F.size("words") - F.col("width") + 1).alias("n_places")
    weights = items.select(
        "item", "item_id", "item_weight", n_positions, F.inline("shingles")
    )
    starts = passages.withColumn("i", F.explode(_shingle_starts(F.col("width"))))
    shingle = _shingle_at(F.col("i"), F.col("width")).alias("shingle")
    shingles = starts.select("row", "item", F.expr("start + i - 1 AS at"), shingle)
    return (
        shingles.join(F.broadcast(weights), ["item", "shingle"])
        .drop("shingle")
        .distinct()
    )


def _score_spans(shared_shingles: DataFrame) -> DataFrame:
    """Slide an item-sized span over `shared_shingles` and return the `first_word` of each local `similarity` maximum.

    A shingle's weight counts from when it enters the span, or its previous occurrence leaves, until it leaves the
    span. Ties between consecutive spans go to the one with the most shingles aligned to their position in the item.
    """
    pair_cols = ("row", "item", "item_id", "item_weight")
    prev_position = F.lag("at").over(
        Window.partitionBy(*pair_cols, "item_at").orderBy("at")
    )
    intervals = shared_shingles.withColumn(
        "enters", F.greatest(F.col("at") - F.col("n_places"), prev_position) + 1
    )
    events = "stack(3, enters, weight, 0, at + 1, -weight, 0, at - item_at, 0L, 1) AS (first_word, change, in_place)"
    sums = (F.sum(name).alias(name) for name in ("change", "in_place"))
    deltas = (
        intervals.selectExpr(*pair_cols, events)
        .groupBy(*pair_cols, "first_word")
        .agg(*sums)
    )

    pair_window = Window.partitionBy(*pair_cols).orderBy("first_word")
    similarity = F.sum("change").over(pair_window) / F.col("item_weight")
    spans = deltas.withColumns(
        {
            "similarity": similarity,
            "level": F.count_if(F.col("change") != 0).over(pair_window),
        }
    )
    best_start = F.expr("min_by(first_word, (-in_place, first_word)) AS first_word")
    plateaus = spans.groupBy(*pair_cols, "level", "similarity").agg(best_start)
    adjacent_max = F.greatest(
        F.lag("similarity").over(pair_window), F.lead("similarity").over(pair_window)
    )
    peaks = plateaus.withColumn("beside", adjacent_max).filter("similarity > beside")
    return peaks.select("row", "item", "item_id", "first_word", "similarity")


def _select_best_alignments(spans: DataFrame, max_shift: int) -> DataFrame:
    """Keep the most similar spans within `max_shift` words, since a slightly shifted span still matches the item."""
    shift_window = (
        Window.partitionBy("row", "item")
        .orderBy("first_word")
        .rangeBetween(-max_shift, max_shift)
    )
    return (
        spans.withColumn("best", F.max("similarity").over(shift_window))
        .filter("similarity = best")
        .drop("item", "best")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    max_index_entries: int = MAX_INDEX_ENTRIES,
) -> DataFrame:
    """Find every occurrence of a `benchmark` item (`item_id`, `text`) in the documents.

    The result is materialized and contains the document's `row` key, the `item_id`, the span's `first_word`
    (0-based; negative if the text starts partway through the item) and its `similarity`: the fraction of the item's
    shingle weight present in the span. A copy that meets `min_similarity` is always found, regardless of its
    position or how it was edited or truncated.

    Null and empty texts on either side match nothing, and long texts are not truncated. An item shorter
    than a shingle must match exactly. Null ids are kept, duplicate rows count once, an empty table on either
    side yields no rows, and other columns are ignored.
    """
    items = materialize(
        _prepare_benchmark_items(benchmark, shingle_words, min_similarity)
    )
    leaks = []
    for batch in _batch_items(
        items, max(max_index_entries // (BLOCKS * len(_bit_flip_masks(radius))), 1)
    ):
        scored = _score_spans(
            _find_shared_shingles(_find_candidate_passages(docs, batch, radius), batch)
        )
        verified = scored.filter(F.col("similarity") >= min_similarity)
        leaks.append(
            materialize(_select_best_alignments(verified, max(WINDOW_STRIDES.values())))
        )
    return union_all(leaks)


def decontaminate(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows of `docs` that appear in `leaks` (from `find_leaks`), preserving all columns and duplicate rows."""
    key_col = temp_column_name(docs)
    return docs.join(
        leaks.select(F.col("row").alias(key_col)), row_key() == F.col(key_col), "anti"
    )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the `contaminated` flag, matched item count and ids, and highest similarity for each row of `docs`."""
    leak_summary = leaks.groupBy("row").agg(
        F.max("similarity").alias("best"), F.collect_set("item_id").alias("item_ids")
    )
    return skew_join(
        docs.select(row_key().alias("row")), leak_summary, ["row"], "left"
    ).selectExpr(
        "row.doc_id",
        "best IS NOT NULL AS contaminated",
        "bigint(nvl(array_size(item_ids), 0)) AS n_items",
        "nvl(best, 0D) AS similarity",
        "concat_ws(',', CAST(sort_array(item_ids) AS array<string>)) AS items",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `contamination_report` for all documents against the full benchmark."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )
