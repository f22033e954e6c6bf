"""Incrementally updated Parquet tables, with write cost proportional to the batch size.

This is the usual merge-on-read (base and deltas) pattern for a data lake without a table format. Each batch
adds one folder (a layer) per table containing only the changed rows, and a single commit publishes them
atomically. In a keyed table, the row in the latest layer takes precedence. Layers are periodically compacted
to keep reads fast. Large layers are hash-partitioned on the first key column, so that a lookup reads only
the partitions that its keys map to.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay import storage
from loadbay.operators.joins import broadcast_if_small, skew_join
from loadbay.operators.versions import latest_per_key
from loadbay.session import qualify
from loadbay.sinks.commits import write_commit, read_last_commit

MAX_LAYERS = 16
PART_BYTES = 32 << 20
# Partition counts are powers of two up to this limit, so a key's hash modulo it gives its partition in any layer.
MAX_PARTS = 1 << 17


class TableSpec(NamedTuple):
    """The schema and key columns of a stored table. A table without a key is append-only."""

    schema: str
    key: Sequence[str] = ()


class _Layer(NamedTuple):
    number: int
    folder: str
    n_bytes: int
    n_parts: int = 1


class _Transaction(NamedTuple):
    layers: dict[str, list[_Layer]]
    new_folders: ExitStack


def _write_files(df: DataFrame, folder: str) -> dict[str, int]:
    df.write.parquet(folder, mode="append")
    return {
        entry.base_name: entry.size
        for entry in storage.list_folder(folder)
        if entry.extension == "parquet"
    }


class TransactionalStore:
    """A set of tables in one folder that are committed atomically. If two writers overlap, the second commit fails."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Mapping[str, TableSpec]
    ):
        self._spark = spark
        self._folder = qualify(spark, folder)
        self._tables = tables
        self._open: _Transaction | None = None

    def has_batch(self, batch_id: int) -> bool:
        """Check whether a micro-batch is already committed, for example when it is replayed after a restart.

        Only the last batch is ever replayed. An earlier batch ID means that the stream has lost its checkpoint.
        """
        last_batch_id = read_last_commit(self._folder).get("batch_id")
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self._folder} is at batch {last_batch_id}, not {batch_id}; it belongs to another checkpoint"
            )
        return batch_id == last_batch_id

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result.

        The base layer usually holds most rows. It is only anti-joined with the keys changed in later
        layers, and is not shuffled as long as that key set is small.
        """
        layers = self._layers(name)
        key = self._tables[name].key
        if not key or len(layers) < 2:
            return self._live(self._scan(name, layers))
        unchanged_df = skew_join(
            self._scan(name, layers[:1]),
            self._scan(name, layers[1:]).select(*key),
            key,
            "anti",
        )
        changed_df = self._newest(name, self._scan(name, layers[1:]), len(layers) - 1)
        return self._live(unchanged_df.unionByName(changed_df))

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, whose columns must be a subset of the table's key columns.

        The join is null-safe. If `keys_df` includes the first key column, non-matching partitions are pruned.
        Only the matching rows are shuffled, unless `keys_df` is too large to broadcast.
        """
        layers, partition_ids = self._layers(name), None
        if self._tables[name].key[0] in keys_df.columns and any(
            layer.n_parts > 1 for layer in layers
        ):
            partition_ids = [
                row[0]
                for row in keys_df.select(self._part(name, MAX_PARTS))
                .distinct()
                .collect()
            ]
        df = self._scan(name, layers, partition_ids)
        if layers:
            df = skew_join(df, broadcast_if_small(keys_df), keys_df.columns, "semi")
        return self._live(self._newest(name, df, len(layers)))

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[None]:
        """Commit all writes in the block atomically. If the block fails, the tables are left unchanged."""
        previous_commit = read_last_commit(self._folder)
        layers = {
            name: self._committed_layers(previous_commit, name) for name in self._tables
        }
        with ExitStack() as new_folders:
            self._open = _Transaction(layers, new_folders)
            try:
                yield
                for name in self._tables:
                    layers[name] = self._merged_layers(name)
            finally:
                self._open = None
        live_folders = [
            layer.folder for table_layers in layers.values() for layer in table_layers
        ]
        write_commit(
            self._folder,
            previous_commit,
            live=live_folders,
            batch_id=batch_id,
            layers=layers,
        )

    def write(self, name: str, df: DataFrame, delete_if: str = "false") -> DataFrame:
        """Write `df` to a table in the current transaction, and return the rows as read back from storage.

        For a keyed table, `df` must have unique keys. Rows are upserted, except that those matching the
        SQL condition `delete_if` delete the stored row instead.
        """
        if self._open is None:
            raise RuntimeError("tables can be written only within a transaction")
        layer = self._write_layer(name, df.withColumn("_deleted", F.expr(delete_if)))
        self._open.layers[name].append(layer)
        return self._scan(name, [layer]).drop("_deleted", "_layer")

    def _layers(self, name: str) -> list[_Layer]:
        if self._open is not None:
            return self._open.layers[name]
        return self._committed_layers(read_last_commit(self._folder), name)

    @staticmethod
    def _committed_layers(commit: Mapping, name: str) -> list[_Layer]:
        return [_Layer(*layer) for layer in commit.get("layers", {}).get(name, [])]

    def _part(self, name: str, n_partitions: int) -> Column:
        column = self._tables[name].key[0]
        return F.pmod(
            F.xxhash64(F.col(column).cast(self._schema(name)[column].dataType)),
            F.lit(n_partitions),
        )

    def _write_layer(self, name: str, df: DataFrame) -> _Layer:
        number = max((layer.number for layer in self._layers(name)), default=0) + 1
        folder_context = storage.fresh_folder(
            f"{self._folder}/{name}", f"{number:08d}-", keep=True
        )
        folder = self._open.new_folders.enter_context(folder_context)
        df = df.withColumn("_layer", F.lit(number)).to(self._schema(name))
        if self._tables[name].key:
            n_bytes, n_partitions = self._write_parts(name, df, folder)
        else:
            n_bytes = sum(_write_files(df, folder).values())
            n_partitions = 1
        return _Layer(
            number, folder.removeprefix(f"{self._folder}/"), n_bytes, n_partitions
        )

    def _write_parts(self, name: str, df: DataFrame, folder: str) -> tuple[int, int]:
        """Stage `df` to measure its size and hash-partition it if large. Return the byte size and partition count."""
        with storage.fresh_folder(folder, "uncut-") as staging:
            file_sizes = _write_files(df, staging)
            n_partitions = min(
                1 << (sum(file_sizes.values()) // PART_BYTES).bit_length(), MAX_PARTS
            )
            if n_partitions == 1:
                for file_name in file_sizes:
                    storage.move(f"{staging}/{file_name}", f"{folder}/{file_name}")
            else:
                partitioned_df = self._spark.read.parquet(staging).withColumn(
                    "_part", self._part(name, n_partitions)
                )
                partitioned_df.hint("rebalance", "_part").write.partitionBy(
                    "_part"
                ).parquet(folder, mode="append")
        return sum(file_sizes.values()), n_partitions

    def _merged_layers(self, name: str) -> list[_Layer]:
        """Compact the newest layers once the count exceeds `MAX_LAYERS`. Much larger older layers are not rewritten."""
        layers = self._layers(name)
        if len(layers) <= MAX_LAYERS:
            return layers
        sizes = [layer.n_bytes for layer in layers]
        start_index = next(
            (i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        df = self._newest(
            name, self._scan(name, layers[start_index:]), len(layers) - start_index
        )
        return [
            *layers[:start_index],
            self._write_layer(name, df if start_index else df.filter("NOT _deleted")),
        ]

    def _schema(self, name: str) -> StructType:
        return StructType.fromDDL(
            f"{self._tables[name].schema}, _deleted boolean, _layer bigint"
        )

    def _folders(self, layer: _Layer, partition_ids: Sequence[int] | None) -> list[str]:
        """Return the folders to scan for `layer`, pruned to `partition_ids` (hashes modulo `MAX_PARTS`) if given."""
        folder = f"{self._folder}/{layer.folder}"
        partition_names = {
            f"_part={partition_id % layer.n_parts}"
            for partition_id in partition_ids or ()
        }
        if partition_ids is None or len(partition_names) == layer.n_parts:
            return [folder]
        return [
            f"{folder}/{entry.base_name}"
            for entry in storage.list_folder(folder)
            if entry.base_name in partition_names
        ]

    def _scan(
        self,
        name: str,
        layers: Sequence[_Layer],
        partition_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        folders = [
            folder for layer in layers for folder in self._folders(layer, partition_ids)
        ]
        df = self._spark.read.schema(self._schema(name)).parquet(
            *folders, recursiveFileLookup=True
        )
        return df if folders else df.limit(0)

    def _newest(self, name: str, df: DataFrame, n_layers: int) -> DataFrame:
        key = self._tables[name].key
        return latest_per_key(df, key, "_layer") if key and n_layers > 1 else df

    @staticmethod
    def _live(df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").drop("_deleted", "_layer")
