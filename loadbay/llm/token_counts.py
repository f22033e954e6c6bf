"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

A batch retracts (-1) the stored counts of every id it deletes or updates, and adds (+1) its new counts. The
totals are integer sums, so the deltas apply exactly and no text is counted twice. Counts, totals and the
batch id are committed atomically; batches that were already applied are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.corpus import row_key, sanitize_text
from loadbay.llm.tokens import Tokenizer, token_counts
from loadbay.operators.joins import skew_join
from loadbay.session import materialize, temporary_folder
from loadbay.sinks.state import TransactionalStore, TableSpec

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

_COUNT_KEY = ("doc_id", *GROUP_COLUMNS)
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"
_TABLES = {
    "counts": TableSpec(f"doc_id long, {_TOTALS_SCHEMA}", _COUNT_KEY),
    "totals": TableSpec(_TOTALS_SCHEMA, GROUP_COLUMNS),
    "batches": TableSpec("batch string", ["batch"]),
}


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Aggregate `MEASURES` by `doc_id`, `source`, `lang` and `tokenizer` version.

    Null or empty texts have zero tokens, and long texts are not truncated. Rows with the same id (including
    null) all count if they differ in text, source or language; exact duplicates count once. Empty input
    gives empty output, and other columns are ignored.
    """
    counts = token_counts(sanitize_text(), tokenizers).alias("counts")
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")
    distinct = docs.select(
        row_key().alias("row"), "source", "lang", n_bytes, counts
    ).distinct()
    by_tokenizer = F.map_from_arrays(
        F.lit([tokenizer.version for tokenizer in tokenizers]), F.col("counts")
    )
    exploded = distinct.select(
        "*",
        F.lit(1).alias("n_docs"),
        F.explode(by_tokenizer).alias("tokenizer", "n_tokens"),
    )
    return exploded.groupBy("row.doc_id", *GROUP_COLUMNS).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    )


class TokenCountStore:
    """Persistent per-document token counts and their totals. Update cost is proportional to batch size."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._store = TransactionalStore(spark, folder, _TABLES)

    def apply(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically and idempotently. Return True if it was new, or False if already applied.

        First, every `doc_id` in `deleted` is removed for all tokenizers; unknown and duplicate ids are safe.
        Then `counts` (the output of `count_tokens`) replaces all stored rows with the same id and tokenizer,
        which may move a document to another source or language. A batch must therefore include all documents
        for each of its ids. Key comparisons are null-safe.
        """
        batch_row = self._spark.range(1).select(F.lit(batch_id).alias("batch"))
        if not self._store.lookup("batches", batch_row).isEmpty():
            return False
        empty_df = self._store.read("counts").limit(0)
        with temporary_folder(self._spark) as temp_dir, self._store.transaction():
            added = (
                empty_df
                if counts is None
                else materialize(counts.select(empty_df.columns), temp_dir)
            )
            retracted = materialize(
                self._withdrawn(added, empty_df if deleted is None else deleted),
                temp_dir,
            )
            deltas = added.union(
                retracted.withColumns(
                    {measure: -F.col(measure) for measure in MEASURES}
                )
            )
            self._store.write(
                "totals", self._moved_totals(deltas), delete_if="n_docs = 0"
            )
            deletes = skew_join(
                retracted, added.select(*_COUNT_KEY), _COUNT_KEY, "anti"
            ).withColumn("n_docs", F.lit(0))
            self._store.write("counts", added.union(deletes), delete_if="n_docs = 0")
            self._store.write("batches", batch_row)
        return True

    def totals(self) -> DataFrame:
        """Return `MEASURES` for each source, language and tokenizer version with at least one document."""
        return self._store.read("totals")

    def counts(self) -> DataFrame:
        """Return the current counts by document id, source, language and tokenizer version."""
        return self._store.read("counts")

    def _withdrawn(self, added: DataFrame, deleted: DataFrame) -> DataFrame:
        superseded = self._store.lookup("counts", added.select("doc_id", "tokenizer"))
        return superseded.union(
            self._store.lookup("counts", deleted.select("doc_id").distinct())
        ).distinct()

    def _moved_totals(self, deltas: DataFrame) -> DataFrame:
        current_totals = self._store.lookup(
            "totals", deltas.select(*GROUP_COLUMNS).distinct()
        )
        sums = (F.sum(measure).alias(measure) for measure in MEASURES)
        return (
            current_totals.union(deltas.drop("doc_id"))
            .groupBy(*GROUP_COLUMNS)
            .agg(*sums)
        )
