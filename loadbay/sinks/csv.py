"""Lossless CSV exports compatible with any RFC 4180 reader.

Files are UTF-8 with one header row. Whitespace is preserved, quotes are doubled, null is an empty field and
``''`` is a quoted empty field. In a single-column table, null is therefore an empty line.
"""

import csv
import io
import posixpath
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import storage
from loadbay.schemas import quoted
from loadbay.session import qualify, temporary_folder
from loadbay.sinks import copying
from loadbay.sinks.commits import write_commit, read_last_commit
from loadbay.sinks.replacing import move_files, supersede_files
from loadbay.sources.listing import list_files

_WRITE_OPTIONS = {
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "compression": "none",
}


def _format_values(df: DataFrame) -> DataFrame:
    """Format decimals and timestamps as strings to avoid Spark's scientific notation and millisecond truncation."""
    utc_template = (
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros({}) * INTERVAL '0.000001' SECOND"
    )
    templates_by_type = {
        "decimal": "try_cast({} AS string)",
        "timestamp": f"replace(string({utc_template}), ' ', 'T') || 'Z'",
        "timestamp_ntz": "replace(string({}), ' ', 'T') || 'Z'",
    }
    formatted_columns = {
        field.name: F.expr(
            templates_by_type[field.dataType.typeName()].format(quoted(field.name))
        )
        for field in df.schema
        if field.dataType.typeName() in templates_by_type
    }
    return df.withColumns(formatted_columns)


def _write_parts(
    df: DataFrame, folder: str, header: bool = False, partition_by: Sequence[str] = ()
) -> None:
    """Write one part file per task. Spark's CSV writer skips empty lines, so a single column is written as text."""
    data_columns = df.drop(*partition_by).columns
    if len(data_columns) > 1:
        _format_values(df).write.options(**_WRITE_OPTIONS).partitionBy(
            *partition_by
        ).csv(folder, mode="append", header=header)
        return
    value = F.col(quoted(data_columns[0])).cast("string")
    quoted_value = F.concat(
        F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
    )
    line = F.when(value.rlike(r'[",\r\n]|\A\z'), quoted_value).otherwise(
        F.coalesce(value, F.lit(""))
    )
    if header:
        is_first_row = F.monotonically_increasing_id() == F.shiftleft(
            F.spark_partition_id().cast("long"), 33
        )
        line = F.concat(
            F.when(is_first_row, _encode_header(data_columns).decode()).otherwise(""),
            line,
        )
    writer = (
        _format_values(df)
        .select(*partition_by, line.alias("value"))
        .write.partitionBy(*partition_by)
    )
    writer.options(maxRecordsPerFile=0, lineSep="\n", compression="none").mode(
        "append"
    ).text(folder)


def _list_part_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_files(spark, folder, "part-", recursive=False)


def export_csv(df: DataFrame, folder: str) -> str:
    """Export `df` directly under `folder` as one ``part-*.csv`` file per task, and return the folder's full URI.

    The previous export is replaced only after all new files are written.
    """
    spark = df.sparkSession
    folder = qualify(spark, folder)
    with storage.fresh_folder(folder, storage.STAGING_PREFIX) as staging:
        _write_parts(df, staging, header=True)
        parts_df = _list_part_files(spark, staging).filter("n_bytes > 0")
        if parts_df.isEmpty():
            storage.write_file(
                f"{staging}/part-header", [_encode_header(df.columns)], staging
            )
            parts_df = _list_part_files(spark, staging).filter("n_bytes > 0")
        supersede_files(
            _list_part_files(spark, folder).filter("endswith(object_name, '.csv')"),
            folder,
        )
        move_files(
            parts_df, staging, folder, ending=".csv" if len(df.columns) == 1 else ""
        )
    return folder


def _encode_header(columns: Sequence[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue().encode()


def _plan_file_parts(name: str, header: str, parts_folder: str) -> Iterator[dict]:
    """Yield the path, size and offset in the output file `name` for the header file and each part file."""
    sizes = {
        f"{parts_folder}/{e.base_name}": e.size
        for e in storage.list_folder(parts_folder)
        if e.base_name.startswith("part-")
    }
    offset = 0
    for path, n_bytes in [
        (header, storage.get_file_info(header).size),
        *sorted(sizes.items()),
    ]:
        yield {"name": name, "offset": offset, "path": path, "n_bytes": n_bytes}
        offset += n_bytes


def _merge_part_files(
    spark: SparkSession,
    parts_by_name: Mapping[str, str],
    columns: Sequence[str],
    folder: str,
) -> None:
    """Merge each folder of part files into a single named CSV file in `folder`, prepending a header."""
    with temporary_folder(spark) as tmp_folder, storage.fresh_folder(
        folder, storage.STAGING_PREFIX
    ) as staging:
        storage.write_file(
            f"{tmp_folder}/header", [_encode_header(columns)], tmp_folder
        )
        parts = [
            part
            for name, parts_folder in parts_by_name.items()
            for part in _plan_file_parts(name, f"{tmp_folder}/header", parts_folder)
        ]
        n_tasks = (
            len(parts_by_name)
            + sum(part["n_bytes"] for part in parts) // copying.RANGE_BYTES
        )
        copying.assemble_files(
            spark.createDataFrame(pa.Table.from_pylist(parts)), staging, n_tasks
        )
        staged_df = list_files(spark, staging, recursive=False).filter(
            F.col("object_name").isin(*parts_by_name)
        )
        move_files(staged_df, staging, folder)


def export_csv_file(df: DataFrame, path: str) -> None:
    """Export `df` as a single CSV file at `path`, replacing any existing file only once the new one is complete.

    Rows are computed and formatted in parallel, and the resulting part files are then concatenated.
    Use `export_csv` to avoid this extra copy if the consumer accepts multiple files.
    """
    spark = df.sparkSession
    path = qualify(spark, path)
    with temporary_folder(spark) as parts_folder:
        _write_parts(df, parts_folder)
        _merge_part_files(
            spark,
            {posixpath.basename(path): parts_folder},
            df.columns,
            storage.parent(path),
        )


def export_csv_files(df: DataFrame, folder: str) -> str:
    """Export one CSV file per distinct `file_name` value. No empty files are created.

    Like `export_csv`, this replaces the entire previous export and returns the URI of `folder`.
    """
    spark = df.sparkSession
    folder = qualify(spark, folder)
    previous_commit = read_last_commit(folder)
    with temporary_folder(spark) as parts_folder, storage.fresh_folder(
        folder, storage.STAGING_PREFIX
    ) as staging:
        _write_parts(df, parts_folder, partition_by=["file_name"])
        parts_by_name = {
            unquote(
                entry.base_name.removeprefix("file_name=")
            ): f"{parts_folder}/{entry.base_name}"
            for entry in storage.list_folder(parts_folder)
            if entry.base_name.startswith("file_name=")
        }
        if any("/" in name for name in parts_by_name):
            raise ValueError("a file name must not contain '/'")
        if parts_by_name:
            _merge_part_files(
                spark, parts_by_name, df.drop("file_name").columns, staging
            )
        managed_names = sorted({*previous_commit.get("names", ()), *parts_by_name})
        write_commit(folder, previous_commit, names=managed_names)
        supersede_files(
            list_files(spark, folder, recursive=False).filter(
                F.col("object_name").isin(managed_names)
            ),
            folder,
        )
        move_files(list_files(spark, staging, recursive=False), staging, folder)
    return folder
