"""Reference parser for input files, using the standard library's CSV reader."""

import csv
import datetime
import io
import math

from flatlake.schema import DATE, DOUBLE, INT, TEXT


def _parse_double(text):
    return float(text) if math.isfinite(float(text)) else None


def _parse_int(text):
    return (
        int(float(text))
        if float(text).is_integer() and abs(float(text)) < 2**31
        else None
    )


def _parse_cell(text, data_type):
    parsers = {
        TEXT: str,
        INT: _parse_int,
        DOUBLE: _parse_double,
        DATE: datetime.date.fromisoformat,
    }
    try:
        return parsers[data_type](text) if text else None
    except ValueError:
        return None


def read_csv_rows(content, semicolons):
    text = content.removeprefix("\N{BYTE ORDER MARK}")
    delimiter = ";" if semicolons and ";" in text.partition("\n")[0] else ","
    return filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))


def records(content, schema, semicolons):
    """Yield (record number, typed row) pairs; the row is None if it has more fields than the header."""
    csv_rows = read_csv_rows(content, semicolons)
    header = next(csv_rows, [])
    for record_no, cells in enumerate(csv_rows, 1):
        cells_by_column = dict(zip(header, cells))
        row = {
            field.name: _parse_cell(cells_by_column.get(field.name), field.dataType)
            for field in schema
        }
        yield record_no, row if len(cells) <= len(header) else None
