"""Fuzz tests: page parsing matches the row-by-row reference implementation on synthetically corrupted HTML."""

import random
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatlake.plans.collection.queries import discover_links
from flatlake.plans.pages import queries as page_queries
from tests.brute_force.collection import discovered_links
from tests.brute_force.pages import Words, expected_rows
from tests.support import assert_same_rows, read_table_rows

VARIANTS_PER_PAGE = 4
STRAY_MARKUP = (
    "<div>",
    "</div>",
    "<br>",
    "<p>",
    "<span>5 $</span>",
    "<ul><a>x</a><a>y</a></ul>",
    "<!-- <p> -->",
    "😀",
)
WHITESPACE_VARIANTS = ("\N{NO-BREAK SPACE}", "&nbsp;", "\n", "  ")


def damaged(html: str, rng: random.Random) -> str:
    tokens = re.findall(r"<[^>]*>|[^<]+", html)
    for _ in range(rng.randrange(5)):
        start = rng.randrange(len(tokens) + 1)
        span = slice(start, start + rng.randrange(1, 12))
        whitespace = rng.choice(WHITESPACE_VARIANTS)
        reformatted = [
            (
                token
                if re.search("[<&{]", token)
                else token.upper().replace(" ", whitespace)
            )
            for token in tokens[span]
        ]
        tokens[span] = rng.choice(
            [
                [],
                tokens[span] * 2,
                reformatted,
                [rng.choice(STRAY_MARKUP), *tokens[span]],
            ]
        )
    is_truncated = rng.random() < 0.2
    return "".join(tokens[: rng.randrange(len(tokens) + 1)] if is_truncated else tokens)


@pytest.fixture(scope="module")
def damaged_dir(data_root, tmp_path_factory) -> str:
    source_dir = data_root / "sf0.01"
    output_dir = tmp_path_factory.mktemp("damaged")
    rng = random.Random(11)
    shutil.copyfile(
        source_dir / "vocabulary.parquet", output_dir / "vocabulary.parquet"
    )
    for name in ("detail_pages.parquet", "search_pages.parquet"):
        table = pq.read_table(source_dir / name)
        pages = [
            page
            | {"page_id": page_id, "html": page["html"] and damaged(page["html"], rng)}
            for page_id, page in enumerate(table.to_pylist() * VARIANTS_PER_PAGE)
        ]
        pq.write_table(pa.Table.from_pylist(pages, table.schema), output_dir / name)
    return str(output_dir)


@pytest.mark.parametrize("name", ["assemble_site_a", "assemble_site_b"])
def test_listings_match_reference(spark, damaged_dir, name):
    words = Words(read_table_rows(damaged_dir, "vocabulary"))
    expected = expected_rows(name, read_table_rows(damaged_dir, "detail_pages"), words)
    assert_same_rows(getattr(page_queries, name)(spark, damaged_dir), expected)


def test_links_match_reference(spark, damaged_dir):
    assert_same_rows(
        discover_links(spark, damaged_dir),
        discovered_links(read_table_rows(damaged_dir, "search_pages")),
    )
