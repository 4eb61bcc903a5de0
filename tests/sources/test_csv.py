"""CSV read and write tests. All input files are synthetic, and some are intentionally malformed."""

import csv
import datetime
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error, spark_partition_id

from flatlake.plans.intake.checklist import check_folder
from flatlake.plans.intake.deliveries import import_listing_folder
from flatlake.schema import (
    DATABASE_EXTRACT,
    DATE,
    DOUBLE,
    INT,
    LISTING,
    TEXT,
    struct_of,
)
from flatlake.sources.csv_files import parse_csv_files, read_csv_folder
from flatlake.sources.extracts import (
    EXPORT_NAME,
    export_listings,
    read_extract,
    read_extract_in_order,
    write_extract,
)
from flatlake.sources.parts import Parts
from flatlake.sources.store import ListingStore
from tests.brute_force import csv_files
from tests.support import (
    assert_same_rows,
    make_clean_listings,
    collect_column,
    raw_listings,
)

SCHEMA = struct_of(name=TEXT, rooms=INT, area=DOUBLE, day=DATE)
BOM = "\N{BYTE ORDER MARK}"
EDGE_CASE_TEXTS = [
    'say "hi"',
    "a,b;c",
    "two\nlines",
    "crlf\r\ninside",
    " padded ",
    "back\\slash\\",
    '\\"',
    "#1",
    "🏠 ё",
]


def parse(spark, *contents, separators=(",",)):
    files_df = spark.createDataFrame(
        enumerate(contents), "file_id long, content string"
    )
    return parse_csv_files(files_df, SCHEMA, separators)


def test_maps_columns_by_header_and_nulls_invalid_values(spark):
    content = f'{BOM}day,note,name,rooms\r\n2026-01-05,x," a ",3.0\r\n\r\nsoon,,"",2.5\r\n2026-02-30\r\n'
    assert [
        tuple(row)[1:]
        for row in parse(spark, content).records.orderBy("record_no").collect()
    ] == [
        (1, " a ", 3, None, datetime.date(2026, 1, 5)),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]


def test_overlong_records_are_quarantined_with_their_record_number(spark):
    parsed = parse(spark, "name,rooms\na,1\nb,2,\nc,3")
    assert collect_column(parsed.records, "record_no", "record_no") == [1, 3]
    assert_same_rows(
        parsed.overlong, [{"file_id": 0, "record_no": 2, "record": "b,2,"}]
    )


def test_parses_unescaped_and_unclosed_quotes(spark):
    records_df = parse(spark, 'name,rooms\n5" pipe,1\n"cut, off\n2').records
    assert collect_column(records_df, "name", "record_no") == ['5" pipe', "cut, off\n2"]


def test_bare_carriage_return_is_not_a_line_terminator(spark):
    parsed = parse(spark, f'{BOM}\r\n"name"\na\rb\r\n"c\r"\n\nd\r,"e\nf"\r\n')
    assert collect_column(parsed.records, "name", "record_no") == ["a\rb", "c\r"]
    assert parsed.overlong.collect() == [(0, 3, 'd\r,"e\nf"')]


def test_parses_empty_files_and_large_fields(spark):
    text = 'long "line"\n' * 50_000
    escaped = text.replace('"', '""')
    assert collect_column(
        parse(spark, "", BOM, "name\n", f'name\n"{escaped}"\n').records,
        "name",
        "record_no",
    ) == [text]


def test_parser_matches_stdlib_csv_on_random_files(spark):
    rng = random.Random(8)
    cells = [*EDGE_CASE_TEXTS, "", "3", "3.0", "-2.5", "2026-03-01", "2026-13-01"]

    def make_random_csv():
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            delimiter=rng.choice(",;"),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writerow(rng.sample([*SCHEMA.names, "other"], rng.randint(2, 5)))
        writer.writerows(
            rng.choices(cells, k=rng.randint(0, 6)) for _ in range(rng.randrange(8))
        )
        return buffer.getvalue()

    contents = [make_random_csv() for _ in range(200)]
    expected = [
        {"file_id": file_id, "record_no": record_no, **row}
        for file_id, content in enumerate(contents)
        for record_no, row in csv_files.records(content, SCHEMA, semicolons=True)
        if row
    ]
    assert_same_rows(parse(spark, *contents, separators=(";", ",")).records, expected)


def test_parses_records_spanning_input_splits_and_arrow_batches(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    texts = random.Random(1).choices(
        [*EDGE_CASE_TEXTS, "\n\nblank\n\nlines\n"], k=3_000
    )
    for name in ("a b+%ё.csv", "c.csv"):
        with open(tmp_path / name, "w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file).writerows([("rooms", "name"), *enumerate(texts, 1)])
    records_df = parse_csv_files(read_csv_folder(spark, str(tmp_path)), SCHEMA).records
    expected = [
        (name, n, text, n)
        for name in ("a b+%ё.csv", "c.csv")
        for n, text in enumerate(texts, 1)
    ]
    assert (
        sorted(records_df.select("file_name", "record_no", "name", "rooms").collect())
        == expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_file_is_parsed_across_multiple_partitions(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "rooms,name\n" + "".join(f'{n},"two\nlines"\n' for n in range(1, 60_001))
    )
    records_df = parse_csv_files(read_csv_folder(spark, str(tmp_path)), SCHEMA).records
    rows = records_df.select(
        "record_no", "rooms", "name", spark_partition_id()
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        (n, n, "two\nlines") for n in range(1, 60_001)
    ]
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 2


def test_chunked_and_whole_file_parsing_match_on_malformed_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = random.Random(3)
    tokens = [*'"",;\n\n\ra🏠', BOM, "\r\n", "name", '""']
    prefixes = [
        "",
        "name,rooms\n",
        "name;rooms\r\n",
        "\n" * 7 + '"a\n\n\n\nb";name\n',
        f'{BOM}"name"\n',
    ]
    contents = [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=n % 90)) + "\n"
        for n in range(180)
    ]
    for n, content in enumerate(contents):
        (tmp_path / f"{n}.csv").write_bytes(content.encode())
    whole_file_rows = parse(spark, *contents, separators=(";", ",")).rows.collect()
    chunked_rows = parse_csv_files(
        read_csv_folder(spark, str(tmp_path)), SCHEMA, (";", ",")
    ).rows.collect()
    expected = sorted((f"{row.file.file_id}.csv", *row[1:]) for row in whole_file_rows)
    assert sorted((row.file.file_name, *row[1:]) for row in chunked_rows) == expected


def test_check_folder_reports_header_mismatches_and_record_counts(spark, tmp_path):
    header = ",".join(LISTING.names)
    files = {
        "1.csv": f"{BOM}{header}\na,,,,,,3\nb\na,,,,,,3.0\n{',' * 40}\n",
        "2 again.csv": f"{header.replace('url', 'z').replace('price', 'Price')},z\nb\nc\n",
        "3.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content, encoding="utf-8")
    assert check_folder(spark, str(tmp_path), "raw").collect() == [
        ("1.csv", 29, None, None, 4, 3, 1),
        ("2 again.csv", 30, "price, url", "Price, z", 2, 2, 1),
        ("3.csv", 0, ", ".join(sorted(LISTING.names)), None, 0, 0, 0),
    ]


def test_folder_import_is_idempotent_and_preserves_file_order(spark, tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "2.csv").write_text("rooms,listing_id\n3,c\n", encoding="utf-8")
    (folder / "1.csv").write_text(
        'listing_id,description\na,"две\nстроки"\nx,y,z\nb\n', encoding="utf-8-sig"
    )
    (folder / "notes.txt").write_text("listing_id\nignored\n", encoding="utf-8")
    store = ListingStore(spark, str(tmp_path / "store"))
    rejects_dir = str(tmp_path / "rejects")

    assert [
        import_listing_folder(str(folder), store, rejects_dir, "monday")
        for _ in range(2)
    ] == [3, 0]
    stored_rows = [
        (row.listing_id, row.description, row.rooms)
        for row in store.read().orderBy("seq").collect()
    ]
    assert stored_rows == [
        ("a", "две\nстроки", None),
        ("b", None, None),
        ("c", None, 3),
    ]
    overlong_df = spark.read.parquet(
        Parts(spark, f"{rejects_dir}/overlong-monday").newest()
    )
    assert_same_rows(
        overlong_df, [{"file_name": "1.csv", "record_no": 2, "record": "x,y,z"}]
    )


def test_extract_round_trips_and_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "extract")
    listings_df = make_clean_listings(
        spark,
        *(
            {"description": text, "price_usd": 1e21 / 3}
            for text in [*EDGE_CASE_TEXTS, None]
        ),
    )
    write_extract(listings_df, DATABASE_EXTRACT, path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_extract(
            make_clean_listings(spark, {"listing_id": "other"}), DATABASE_EXTRACT, path
        )

    expected = [
        row.asDict()
        for row in listings_df.select("seq", *DATABASE_EXTRACT.names).collect()
    ]
    assert len(read_extract(spark, DATABASE_EXTRACT, path).columns) == 50
    assert_same_rows(read_extract_in_order(spark, DATABASE_EXTRACT, path), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_exported_files_start_with_bom_and_survive_failed_rerun(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "lone\rreturn", "\n", f"{BOM}x", None]
    raw_df = raw_listings(
        spark,
        *({"listing_id": text, "url": text, "price": 0.1 + 0.2} for text in texts),
    )
    export_dir = export_listings(raw_df, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        export_listings(
            raw_df.withColumn("url", raise_error("stopped").cast("string")),
            str(tmp_path),
        )

    assert Parts(spark, str(tmp_path / EXPORT_NAME)).newest() == export_dir
    contents = [path.read_bytes().decode() for path in Path(export_dir).glob("*.csv")]
    assert len(contents) > 1 and all(
        content.startswith(f"{BOM}listing_id,source,") for content in contents
    )
    assert (
        sorted(read_extract_in_order(spark, LISTING, export_dir).collect())
        == raw_df.collect()
    )
