import pytest
from pyspark.errors import AnalysisException

from flatlake.catalogue import get_all_queries
from flatlake.cli import build_parser, main
from flatlake.schema import LISTING
from flatlake.sources.store import ListingStore
from flatlake.streaming.runner import DEFAULT_INTERVAL
from tests.support import collect_column, read_published_rows, read_table_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def small(data_root):
    return str(data_root / "sf0.001")


def run(*args):
    main([str(arg) for arg in args])


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in get_all_queries().values())


def test_help_lists_every_query_with_description(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in get_all_queries().items()
    )


def test_query_prints_rows(small, capsys):
    run("query", "sale_rent_share", small)
    assert "Capital Region" in capsys.readouterr().out


def test_query_does_not_overwrite_existing_directory(small, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        run("query", "sale_rent_share", small, "--output", tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_store_round_trips_through_csv(spark, small, tmp_path, capsys):
    source_dir = tmp_path / "first"
    csv_dir = tmp_path / "csv"
    target_dir = tmp_path / "second"
    for _ in range(2):
        run(
            "import-table",
            f"{small}/raw_listings.parquet",
            source_dir,
            "--batch",
            "start",
        )
    run("export-csv", source_dir, csv_dir)
    export_path = capsys.readouterr().out.strip()
    run("check-csv", export_path, "--output", tmp_path / "checklist.parquet")
    assert {
        row["missing_columns"] for row in read_table_rows(tmp_path, "checklist")
    } == {None}
    run(
        "import-csv",
        export_path,
        target_dir,
        "--batch",
        "start",
        "--rejects",
        tmp_path / "rejects",
    )

    original_rows = sorted(
        read_table_rows(small, "raw_listings"), key=lambda row: row["seq"]
    )
    expected = [
        tuple(None if row[name] == "" else row[name] for name in LISTING.names)
        for row in original_rows
    ]
    assert (
        ListingStore(spark, str(target_dir))
        .read()
        .orderBy("seq")
        .select(*LISTING.names)
        .collect()
        == expected
    )


def test_builds_warehouse_from_raw_listings_via_csv_extract(
    spark, small, tmp_path, capsys
):
    run("clean", small, tmp_path, "--current-year", 2030)
    cleaned_dir = capsys.readouterr().out.strip()
    run("build-warehouse", tmp_path, tmp_path, "--csv")
    fact_rows = read_table_rows(tmp_path / "warehouse/00000001", "listing_fact")
    assert len(fact_rows) == sum(
        row["listing_id"] is not None
        for row in read_table_rows(cleaned_dir, "listing_extract")
    )
    assert {
        row["build_year"] + row["age"] for row in fact_rows if row["age"] is not None
    } == {2030}


def test_check_warehouse_exits_with_message_on_validation_failure(small):
    with pytest.raises(SystemExit, match="location_dim: attributes_repeated"):
        run("check-warehouse", small)


def test_missing_input_path_is_not_treated_as_empty(small, tmp_path):
    missing_path = tmp_path / "typo"
    output_dir = tmp_path / "output"
    for command in (
        ["clean", small, output_dir, "--store", missing_path],
        ["export-csv", missing_path, output_dir],
        ["check-warehouse", missing_path],
    ):
        with pytest.raises(SystemExit, match="typo does not exist"):
            run(*command)
    assert not output_dir.exists()


def test_each_site_is_collected_into_its_own_store(spark, small, tmp_path):
    run("collect-a", small, tmp_path / "a", "--max-listings", 2)
    run("collect-b", small, tmp_path / "b")
    assert (
        collect_column(ListingStore(spark, str(tmp_path / "a")).read(), "source")
        == ["site_a"] * 2
    )
    assert set(
        collect_column(ListingStore(spark, str(tmp_path / "b")).read(), "source")
    ) == {"site_b"}


def test_commands_sharing_output_directory_overwrite_only_their_own_tables(
    small, tmp_path
):
    extract_path = f"{small}/listing_extract.parquet"
    run("clean-basic", small, tmp_path)
    run("tag-table", small, tmp_path)
    run("check-dictionary", small, tmp_path)
    run("load-locations", extract_path, "--path", tmp_path / "location_dim.parquet")
    locations = read_table_rows(tmp_path, "location_dim")
    run("merge-warehouse", extract_path, tmp_path)
    run("check-warehouse", tmp_path)
    assert read_table_rows(tmp_path, "location_dim") == locations
    assert all(
        read_table_rows(tmp_path, name)
        for name in ("tag_flags/00000001/columns-0", "listing_fact")
    )
    assert all(
        read_published_rows(tmp_path / name)
        for name in ("listings", "cleaning_report", "dictionary_violations")
    )


def test_stream_runs_once_unless_scheduled():
    command = ["stream-listings", "inbox", "checkpoint", "store"]
    assert build_parser().parse_args(command).every is None
    assert build_parser().parse_args([*command, "--every"]).every == DEFAULT_INTERVAL
