"""Read input CSV files whose headers vary from file to file.

Spark's CSV source applies one column order to all files, can't distinguish a record with too many fields from
one with a malformed value, and doesn't expose a record's position in its file. This module instead streams each
file through the standard library's CSV reader in batches and casts the values with Spark expressions. Files read
from a folder are split at record boundaries, so that many tasks can parse one large file in parallel.
"""

import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, dropwhile, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    greatest,
    isnotnull,
    isnull,
    left,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    substr,
    transform,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from flatlake.functions.arrays import typed_literal
from flatlake.functions.dates import parse_iso_date
from flatlake.functions.numbers import to_double, to_int
from flatlake.schema import BIGINT, DATE, DOUBLE, INT, TEXT, struct_of
from flatlake.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
FILE_PATTERN = "*.csv"

_CELL_PARSERS = {
    TEXT: lambda cell: cell,
    INT: to_int,
    DOUBLE: to_double,
    DATE: parse_iso_date,
}

_RECORDS_PER_BATCH = 500

# Column holding the byte offset of the input split that a line was read from.
_SPLIT_START_COLUMN = "_split_start"

# Approximate chunk size in characters; chunks contain only complete lines. ``scans`` holds two results of
# ``_scan_record_boundaries`` per separator: first assuming the chunk starts at a record boundary, then inside quotes.
_CHUNK_CHARS = 2**15
_CHUNK_SCHEMA = (
    "file_name string, split long, chunk long, text string, separator int, "
    "scans array<struct<first_end: int, ended: int, quoted: boolean>>"
)

# A slice assigns a chunk's characters from ``start`` to ``end`` (null for the rest of the chunk) to a piece. A piece is
# the header followed by complete records, identified by its first record number. Piece 0 contains only the header.
_SLICE_SCHEMA = (
    "file_name string, split long, chunk long, start int, end int, piece long"
)

# A bare carriage return is data. Mask it during parsing with a surrogate, which can't occur in valid UTF-8.
_BARE_CR_PATTERN = re.compile(r"\r(?!\n)")
_CR_PLACEHOLDER = chr(0xD80D)


@dataclass(frozen=True)
class CsvRecords:
    """The tokenized ``rows`` of a set of CSV files. Each view starts with the columns that identify the file."""

    rows: DataFrame
    schema: StructType

    def stored(self) -> "CsvRecords":
        """Materialize the rows so that a job that reuses them parses the files only once."""
        return replace(self, rows=materialize(self.rows, "csv-records"))

    @property
    def headers(self) -> DataFrame:
        """The ``header`` fields of each file that has a header."""
        return self.rows.where(F.col("record_no") == 0).select(
            "file.*", F.col("cells").alias("header")
        )

    @property
    def overlong(self) -> DataFrame:
        """The ``record_no`` and raw text of each ``record`` that has more fields than its header."""
        return self.rows.where(isnotnull("record")).select(
            "file.*", "record_no", "record"
        )

    @property
    def records(self) -> DataFrame:
        """The records that aren't overlong, cast to the schema, with their 1-based file position in ``record_no``."""
        names_by_type = {
            dtype: [col.name for col in self.schema if col.dataType == dtype]
            for dtype in _CELL_PARSERS
        }

        def parse_cells(dtype: DataType) -> Column:
            """Parse all columns of one type in a single expression to keep the query plan small."""
            indexes = typed_literal(
                [self.schema.names.index(name) for name in names_by_type[dtype]],
                "array<int>",
            )
            cells = transform(
                indexes, lambda index: nullif(get("cells", index), lit(""))
            )
            return transform(cells, _CELL_PARSERS[dtype]).alias(dtype.typeName())

        columns = (
            get(
                field.dataType.typeName(),
                names_by_type[field.dataType].index(field.name),
            ).alias(field.name)
            for field in self.schema
        )
        valid_df = self.rows.where((F.col("record_no") > 0) & isnull("record"))
        return valid_df.select(
            "file", "record_no", *map(parse_cells, names_by_type)
        ).select("file.*", "record_no", *columns)


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read UTF-8 CSV files for ``parse_csv_files``, one row per line: ``file_name``, split offset and ``content``."""
    return spark.read.text(folder, lineSep="\n", pathGlobFilter=FILE_PATTERN).select(
        # Spark URI-encodes the file name. Escape "+" so that it isn't decoded as a space.
        url_decode(F.replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias(_SPLIT_START_COLUMN),
        concat("value", lit("\n")).alias("content"),
    )


def parse_csv_files(
    files_df: DataFrame, schema: StructType, separators: Sequence[str] = (",",)
) -> CsvRecords:
    """Parse ``content`` as CSV files with headers. Consecutive rows that match on all other columns form one file.

    Each file uses the first of ``separators`` found in its header line, falling back to the last one.
    Columns are matched by header name, and unknown columns are ignored. Missing columns, missing trailing
    fields, empty values and unparseable values become null. Empty lines are skipped.

    Input from ``read_csv_folder`` is eagerly materialized to a scratch table, then parsed in parallel pieces.
    """
    if _SPLIT_START_COLUMN in files_df.columns:
        return CsvRecords(
            _reassemble_files(
                parse_csv_files(
                    _split_at_record_boundaries(files_df, separators),
                    schema,
                    separators,
                ).rows
            ),
            schema,
        )
    keyed_df = _key_content_by_file(files_df)
    row_schema = struct_of(
        file=keyed_df.schema["file"].dataType,
        record_no=BIGINT,
        cells=ArrayType(TEXT),
        record=TEXT,
    )
    arrow_schema = to_arrow_schema(row_schema)
    column_names = schema.names

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file_key, *record)
            for file_key, texts in groupby(
                chain.from_iterable(map(_group_text_by_file, batches)), itemgetter(0)
            )
            for record in _tokenize_file(
                map(itemgetter(1), texts), column_names, separators
            )
        )
        return _to_record_batches(rows, arrow_schema)

    return CsvRecords(keyed_df.mapInArrow(tokenize_batches, row_schema), schema)


def _key_content_by_file(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        struct(*files_df.drop("content").columns).alias("file"),
        make_valid_utf8("content"),
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)


def _split_at_record_boundaries(
    lines_df: DataFrame, separators: Sequence[str]
) -> DataFrame:
    """Split files into independently parseable pieces, returning ``file_name``, ``piece`` and ``content``.

    Whether a line break ends a record depends on all preceding quotes. Each chunk is therefore scanned for both
    initial quote states, and only the small scan results are processed sequentially for each file.
    """
    chunk_schema, slice_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_CHUNK_SCHEMA, _SLICE_SCHEMA)
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for split_key, texts in groupby(
            chain.from_iterable(map(_group_text_by_file, batches)), itemgetter(0)
        ):
            for chunk_no, text in enumerate(
                chunk for _, batch_text in texts for chunk in _iter_chunks(batch_text)
            ):
                bom_len = int(
                    split_key[_SPLIT_START_COLUMN] == chunk_no == 0
                    and text.startswith(BYTE_ORDER_MARK)
                )
                first_line = next(
                    (
                        line
                        for line in io.StringIO(text[bom_len:])
                        if line not in ("\n", "\r\n")
                    ),
                    None,
                )
                separator_index = (
                    separators.index(_detect_separator(first_line, separators))
                    if first_line
                    else None
                )
                scans = [
                    _scan_record_boundaries(text, bom_len, sep, in_quotes)
                    for sep in separators
                    for in_quotes in (False, True)
                ]
                yield split_key["file_name"], split_key[
                    _SPLIT_START_COLUMN
                ], chunk_no, text, separator_index, scans

    def slice_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name, chunks in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("file_name"),
        ):
            yield from (
                (name, *chunk_slice) for chunk_slice in _compute_chunk_slices(chunks)
            )

    chunk_key = ["file_name", "split", "chunk"]
    scanned_df = _key_content_by_file(lines_df).mapInArrow(
        lambda batches: _to_record_batches(scan_splits(batches), chunk_schema),
        _CHUNK_SCHEMA,
    )
    chunks_df = materialize(scanned_df, "csv-chunks")
    sorted_df = (
        chunks_df.drop("text").repartition("file_name").sortWithinPartitions(*chunk_key)
    )
    slices_df = sorted_df.mapInArrow(
        lambda batches: _to_record_batches(slice_files(batches), slice_schema),
        _SLICE_SCHEMA,
    )
    content = substr(coalesce(left("text", "end"), "text"), F.col("start") + 1)
    content_df = chunks_df.join(slices_df, chunk_key).select(
        *chunk_key, "start", "piece", content.alias("content")
    )
    pieces_df = content_df.repartition("file_name", "piece").sortWithinPartitions(
        "piece", *chunk_key, "start"
    )
    return pieces_df.select("file_name", "piece", "content")


def _reassemble_files(tokenized_df: DataFrame) -> DataFrame:
    """Convert per-piece record numbers to per-file record numbers and drop the duplicate headers."""
    piece = F.col("file.piece")
    record_no = F.col("record_no")
    columns = {
        "file": struct("file.file_name"),
        "record_no": greatest(piece - 1, lit(0)) + record_no,
    }
    return tokenized_df.where((piece == 0) | (record_no > 0)).withColumns(columns)


def _iter_chunks(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = text.find("\n", start + _CHUNK_CHARS) + 1 or len(text)
        yield text[start:end]
        start = end


def _scan_record_boundaries(
    text: str, start: int, separator: str, in_quotes: bool
) -> tuple[int | None, int, bool]:
    """Return a chunk's first record end offset, the number of records ending in it, and whether it ends inside quotes.

    As in ``csv.reader``, a quote opens only at the start of a field, and text after the closing quote is literal.
    """
    sep = re.escape(separator)
    quoted_tail = r'(?:[^"]++|"")*+"'
    field = rf'(?:"{quoted_tail}|(?!"))[^{sep}\n]*+'
    record_tail = rf"(?:{sep}{field})*+\n"
    blank_lines = r"(?:\r?\n)*+"
    record_re = re.compile(blank_lines + field + record_tail)
    end_offsets = []
    match = (
        re.compile(rf"{quoted_tail}[^{sep}\n]*+{record_tail}")
        if in_quotes
        else record_re
    ).match(text, start)
    while match:
        start, in_quotes = match.end(), False
        end_offsets.append(start)
        match = record_re.match(text, start)
    return (
        next(iter(end_offsets), None),
        len(end_offsets),
        in_quotes or not re.fullmatch(blank_lines, text[start:]),
    )


def _compute_chunk_slices(chunks: Iterable[dict]) -> Iterator[tuple]:
    """Yield the slices of one file's chunks. A new piece starts after the first record that ends in each chunk."""
    header_slices, separator_index, in_quotes, piece, record_count = (
        [],
        None,
        False,
        0,
        0,
    )
    for chunk in chunks:
        separator_index = (
            chunk["separator"] if separator_index is None else separator_index
        )
        scan, chunk_key = chunk["scans"][2 * (separator_index or 0) + in_quotes], (
            chunk["split"],
            chunk["chunk"],
        )
        leading_slice = (*chunk_key, 0, scan["first_end"])
        yield *leading_slice, piece
        if piece == 0:
            header_slices.append(leading_slice)
        if scan["ended"]:
            piece = record_count + 1
            yield from (
                (*chunk_slice, piece)
                for chunk_slice in (
                    *header_slices,
                    (*chunk_key, scan["first_end"], None),
                )
            )
        in_quotes = scan["quoted"]
        record_count = record_count + scan["ended"]


def _detect_separator(header_line: str, separators: Sequence[str]) -> str:
    return next((sep for sep in separators if sep in header_line), separators[-1])


def _group_text_by_file(batch: pa.RecordBatch) -> Iterator[tuple[dict, str]]:
    """Return the file key and concatenated text for each run of consecutive rows from the same file."""
    file_keys, contents = batch.columns
    codes = [
        column.dictionary_encode(null_encoding="encode").indices
        for column in file_keys.flatten()
    ]
    group_starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
    texts = pc.binary_join(
        pa.ListArray.from_arrays(np.append(group_starts, len(batch)), contents), ""
    )
    return zip(
        file_keys.take(group_starts).to_pylist(), (text.as_py() for text in texts)
    )


def _tokenize_file(
    texts: Iterable[str], column_names: Sequence[str], separators: Sequence[str]
) -> Iterator[tuple]:
    """Yield the header as record 0, then each record's number and its selected cells, or its raw text if overlong."""
    lines = chain.from_iterable(
        io.StringIO(_BARE_CR_PATTERN.sub(_CR_PLACEHOLDER, text or "")) for text in texts
    )
    lines = chain([next(lines, "").removeprefix(BYTE_ORDER_MARK)], lines)
    header_line = next(dropwhile(lambda line: not line.strip("\r\n"), lines), "")
    if not header_line:
        return
    line_buffer = []

    def iter_lines() -> Iterator[str]:
        for line in chain([header_line], lines):
            line_buffer.append(line)
            yield line

    csv.field_size_limit(sys.maxsize)
    separator = _detect_separator(header_line, separators)
    for record_no, cells in enumerate(
        filter(None, csv.reader(iter_lines(), delimiter=separator))
    ):
        text = "".join(line_buffer)
        line_buffer.clear()
        if _CR_PLACEHOLDER in text:
            text, *cells = (
                value.replace(_CR_PLACEHOLDER, "\r") for value in (text, *cells)
            )
        if record_no == 0:
            num_columns = len(cells)
            column_indexes = [
                cells.index(name) if name in cells else num_columns
                for name in column_names
            ]
            yield record_no, cells, None
        elif len(cells) > num_columns:
            yield record_no, None, text.strip("\r\n")
        else:
            cells += [None] * (num_columns + 1 - len(cells))
            yield record_no, [cells[index] for index in column_indexes], None
