"""Landed CSV files: parse them by header, type the records, audit each file.

A delivery is one row of ``landed_files`` with the whole Latin-1 file. Spark spreads the files over
tasks, and each file, a few hundred records at most, is parsed there column by column with Arrow's
CSV reader (quoted fields, doubled quotes, line breaks inside quotes, LF or CRLF line ends). Columns
bind to the header by name, so files that order their columns differently give the same records.
Records with too few or too many fields are read one by one. Parsing yields text only; the typed
conversion runs in Spark.

``land_files`` and ``read_landed`` write deliveries to a folder as files and read such a folder.
"""

from __future__ import annotations

import csv
import io
import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.columns import LANDED_HEADERS, RAW_COLUMNS
from orderlens.functions.missing import NA_TOKENS
from orderlens.session import ship_package
from orderlens.storage import exists, open_store, qualified

RECORD_COLUMNS = list(LANDED_HEADERS.values())
_TYPES = dict(RAW_COLUMNS)

# Rows of the parsed text: record_no 0 is the header row of a file, 1.. its data records.
_PARSED_SCHEMA = (
    "file_id bigint, record_no int, n_fields int, header_width int, header_ok boolean, "
    + ", ".join(f"{c} string" for c in RECORD_COLUMNS)
)
RECORDS_SCHEMA = "file_id bigint, record_no int, " + ", ".join(
    f"{c} {_TYPES[c]}" for c in RECORD_COLUMNS
)


# Spark hides files whose names start with an underscore or a dot, so landed names get a prefix.
_PREFIX = "landed-"


def _write_files(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_store(root)
        for pdf in batches:
            paths = []
            for file_id, name, content in zip(pdf["file_id"], pdf["file_name"], pdf["content"]):
                folder = f"{base}/file_id={int(file_id)}"
                filesystem.create_dir(folder, recursive=True)
                # Same id, same bytes: a retried task rewrites the same file.
                path = f"{folder}/{_PREFIX}{os.path.basename(name)}"
                with filesystem.open_output_stream(path) as out:
                    out.write(bytes(content))
                paths.append(path)
            yield pd.DataFrame({"file_id": pdf["file_id"].astype("int64"), "path": paths})

    return write


def land_files(landed: DataFrame, root: str) -> None:
    """Write each landed content as ``<root>/file_id=<id>/landed-<file_name>``."""
    ship_package(landed.sparkSession)
    written = landed.select("file_id", "file_name", "content").mapInPandas(
        _write_files(qualified(landed.sparkSession, root)), "file_id bigint, path string"
    )
    written.write.format("noop").mode("overwrite").save()


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed files under ``root`` as (file_id, file_name, content)."""
    if not exists(spark, root):  # nothing was landed
        return spark.createDataFrame([], "file_id bigint, file_name string, content binary")
    files = spark.read.format("binaryFile").load(root)
    return files.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.regexp_extract("path", f"/{_PREFIX}([^/]*)$", 1).alias("file_name"),
        "content",
    )


_ARROW_SCHEMA = pa.schema(
    [("file_id", pa.int64()), ("record_no", pa.int32()), ("n_fields", pa.int32()), ("header_width", pa.int32())]
    + [("header_ok", pa.bool_())]
    + [(c, pa.string()) for c in RECORD_COLUMNS]
)


def _header(content: bytes) -> list[str]:
    """The first record of a file that is no blank line."""
    lines = csv.reader(io.TextIOWrapper(io.BytesIO(content), encoding="latin-1", newline=""))
    return next((fields for fields in lines if fields), [])


def _read_columns(content: bytes, width: int) -> tuple[pa.Table, list[tuple[int, list[str]]]]:
    """A file's records as text columns, NA tokens null, and those of another width with their numbers.

    The header is record 0 and part of the table.
    """
    irregular: list[tuple[int, list[str]]] = []

    def set_aside(row) -> str:
        irregular.append((row.number - 1, next(csv.reader(io.StringIO(row.text, newline="")))))
        return "skip"

    table = arrow_csv.read_csv(
        pa.BufferReader(content + b"\n"),  # a header alone needs a line end
        # One block and one thread: a record may be as long as the file, and records are numbered.
        read_options=arrow_csv.ReadOptions(
            encoding="latin-1", use_threads=False, autogenerate_column_names=True, block_size=len(content) + 2
        ),
        parse_options=arrow_csv.ParseOptions(newlines_in_values=True, invalid_row_handler=set_aside),
        convert_options=arrow_csv.ConvertOptions(
            column_types={f"f{i}": pa.string() for i in range(width)},
            null_values=NA_TOKENS,
            strings_can_be_null=True,
            quoted_strings_can_be_null=True,
        ),
    )
    return table, irregular


def _parse_file(file_id: int, content: bytes) -> pa.Table:
    csv.field_size_limit(2**31 - 1)  # a field may be as long as a file
    header = _header(content)
    places = [header.index(h) if h in header else None for h in LANDED_HEADERS]
    table, irregular = _read_columns(content, len(header)) if header else (None, [])
    aside = {number for number, _ in irregular}
    regular = table.num_rows if table else 1
    numbers = [n for n in range(regular + len(irregular)) if n not in aside]
    columns = []
    for place in places:
        known = pa.nulls(regular, pa.string()) if place is None else table.column(place).combine_chunks()
        odd = [f[place] if place is not None and place < len(f) and f[place] not in NA_TOKENS else None for _, f in irregular]
        columns.append(pa.chunked_array([known, pa.array(odd, pa.string())]))
    rows = regular + len(irregular)
    header_ok = all(header.count(h) == 1 for h in LANDED_HEADERS)
    return pa.table(
        [
            pa.array([file_id] * rows, pa.int64()),
            pa.array(numbers + [n for n, _ in irregular], pa.int32()),
            pa.array([len(header)] * regular + [len(f) for _, f in irregular], pa.int32()),
            pa.array([len(header)] * rows, pa.int32()),
            pa.array([header_ok] * rows),
            *columns,
        ],
        schema=_ARROW_SCHEMA,
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, content in zip(*batch.columns):
            yield from _parse_file(file_id.as_py(), content.as_py()).combine_chunks().to_batches()


def parse_files(files: DataFrame) -> DataFrame:
    """Header and record rows of each file, as text with NA tokens made null.

    ``files`` has ``file_id`` and ``content`` (Latin-1 bytes). Row ``record_no`` 0 is the
    header; data records count from 1.
    """
    ship_package(files.sparkSession)
    return files.select("file_id", "content").mapInArrow(_parse_files, _PARSED_SCHEMA)


def _typed(c: str):
    t = _TYPES[c]
    return F.col(c) if t == "string" else F.col(c).try_cast(t)


def typed_records(parsed: DataFrame) -> DataFrame:
    """Data records with each column converted to its type; text that is no number is null."""
    cols = [F.col("file_id"), F.col("record_no")] + [_typed(c).alias(c) for c in RECORD_COLUMNS]
    return parsed.where(F.col("record_no") >= 1).select(*cols)


def file_audit(landed: DataFrame) -> DataFrame:
    """Per file: records, short records, missing cells, header check and redelivery.

    A file is redelivered when a file of the same name landed earlier (smaller landed_at,
    ties by file_id); the window is partitioned by file name, so it spreads by name.
    """
    parsed = parse_files(landed)
    # Missing after typing, as the records table holds them: text that is no number counts.
    missing = sum(_typed(c).isNull().cast("int") for c in RECORD_COLUMNS)
    per_file = parsed.groupBy("file_id").agg(
        F.count_if(F.col("record_no") >= 1).alias("n_records"),
        F.count_if((F.col("record_no") >= 1) & (F.col("n_fields") < F.col("header_width"))).alias("n_short"),
        F.coalesce(F.sum(F.when(F.col("record_no") >= 1, missing)), F.lit(0)).cast("bigint").alias("n_missing_cells"),
        F.bool_and("header_ok").alias("header_ok"),
    )
    earlier = Window.partitionBy("file_name").orderBy("landed_at", "file_id")
    names = landed.select(
        "file_id", "file_name", (F.row_number().over(earlier) > 1).alias("redelivered")
    )
    return names.join(per_file, "file_id", "left").select(
        "file_id",
        "file_name",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_short", F.lit(0)).cast("bigint").alias("n_short"),
        F.coalesce("n_missing_cells", F.lit(0)).cast("bigint").alias("n_missing_cells"),
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        "redelivered",
    )
