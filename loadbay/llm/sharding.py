"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

Row number `n` of `N` maps to position ``permute(n)``, which is slot ``position div shards`` of shard
``position mod shards``. Shard sizes therefore differ by at most one row, slots are contiguous, and no random
order is sorted or stored: the seed and `N` determine the mapping between rows and slots in both directions.
Only built-in Spark expressions are used.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.corpus import read_corpus_table
from loadbay.llm.numbering import exclusive_prefix_sum
from loadbay.schemas import quoted

N_SHARDS = 16
SEED = 1
FEISTEL_STEPS = 8
SLOTS_PER_FILE = 50_000


def _int_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers from 0 to `size` - 1.

    The Feistel network permutes the cells of a near-square grid just large enough for `size` values.
    Results in the padding cells are mapped back into range by cycle walking. Each padding cell is visited
    at most once, so no further iteration limit is needed. About one in sqrt(size) values needs cycle walking.
    """

    size: int
    seed: int = SEED

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its permuted position."""
        return self._walk(
            row_number, self._step, F.sequence(F.lit(1), F.lit(FEISTEL_STEPS))
        )

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its row number."""
        return self._walk(
            position, self._step_back, F.sequence(F.lit(FEISTEL_STEPS), F.lit(1))
        )

    @property
    def _height(self) -> int:
        return max(math.isqrt(self.size), 2)

    @property
    def _width(self) -> int:
        return max(-(-self.size // self._height), 2)

    def _noise(self, half: Column, round_number: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_number, half),
            F.lit(self._height),
        )

    def _step(self, cell: Column, round_number: Column) -> Column:
        left = _int_div(cell, self._width)
        right = cell % self._width
        return (
            right * self._height
            + (left + self._noise(right, round_number)) % self._height
        )

    def _step_back(self, cell: Column, round_number: Column) -> Column:
        right = _int_div(cell, self._height)
        mixed = cell % self._height
        return (
            F.pmod(mixed - self._noise(right, round_number), F.lit(self._height))
            * self._width
            + right
        )

    def _walk(
        self,
        start: Column,
        apply_round: Callable[[Column, Column], Column],
        rounds: Column,
    ) -> Column:
        def permute_if_out_of_range(cell: Column, _: Column) -> Column:
            return F.when(cell < self.size, cell).otherwise(
                F.aggregate(rounds, cell, apply_round)
            )

        def cycle_walk(cell: Column) -> Column:
            padding_cells = F.array_repeat(
                F.lit(0), self._height * self._width - self.size
            )
            return F.when(cell < self.size, cell).otherwise(
                F.aggregate(padding_cells, cell, permute_if_out_of_range)
            )

        return F.aggregate(rounds, start.cast("long"), apply_round, cycle_walk)


def assign_shards(
    df: DataFrame, n_shards: int = N_SHARDS, seed: int = SEED, key: str = "doc_id"
) -> DataFrame:
    """Add `shard` (int) and `slot` (long) columns to `df`, using one shuffle.

    Rows are numbered by the integer `key`, so the result is independent of the input's storage layout. Null
    keys sort first, ties are broken by a content hash, and each duplicate row gets its own slot. Null, empty,
    very long or heavily duplicated texts get no special treatment. Empty input gives empty output. Existing
    `shard` and `slot` columns are replaced, and all other columns are preserved.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    content_hash = F.xxhash64(
        *(F.col(quoted(name)).cast("string") for name in df.columns)
    )
    row_number, n_rows = exclusive_prefix_sum(df, key, F.lit(1), content_hash)
    permuted = df.withColumn("slot", row_number).withColumn(
        "slot", Permutation(n_rows, seed).forward(F.col("slot"))
    )
    shard = (F.col("slot") % n_shards).cast("int")
    slot = _int_div(F.col("slot"), n_shards)
    return permuted.select(
        *map(quoted, df.drop("shard", "slot").columns),
        shard.alias("shard"),
        slot.alias("slot"),
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, slots_per_file: int = SLOTS_PER_FILE
) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned as ``shard=<n>/block=<n>``.

    A slot is row ``slot mod slots_per_file`` of block ``slot div slots_per_file``. This lets multiple tasks write
    one shard and lets readers locate any slot directly. An existing `block` column is replaced.
    """
    blocks = sharded_df.withColumn("block", _int_div(F.col("slot"), slots_per_file))
    sorted_df = blocks.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    sorted_df.write.partitionBy("shard", "block").parquet(output_dir)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, and report each one's size (bytes plus one) and checksum.

    `grown_shard` is null, because adding a shard would redistribute rows across all shards.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
