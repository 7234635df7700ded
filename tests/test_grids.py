"""Tests for grid extraction and cell parsing, using synthetic and deliberately malformed pages."""

from __future__ import annotations

import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridsnap.functions.batched_grid import batched_grid, parse_well_formed_grids
from gridsnap.functions.cells import WHITE_SPACE
from gridsnap.functions.irregular_grid import read_grid
from gridsnap.functions.regular_grid import extract_grid_markup
from gridsnap.operators.pages import extract_grid, parse_pages
from gridsnap.operators.records import extract_lag_records
from gridsnap.session import ensure_parallelism
from gridsnap.sources.captures import read_data_dir_captures
from tests.builders import (
    SPECS,
    capture,
    captures_frame,
    lag_cells,
    page_html,
    physical_plan,
    values,
)


def grid(body, attributes='id="GridView35"'):
    return f"<table {attributes}>{body}</table>"


def cell(content):
    return f"<tr><td>{content}</td></tr>"


CASES = {
    "no page": (None, None),
    "no table": ("<p>GridView35</p>", None),
    "no rows": (grid("<tbody></tbody>"), []),
    "empty row": (grid("<tr></tr>"), [[]]),
    "id in other case": (grid(cell("x"), 'id="gridview35"'), None),
    "id of other report": (
        grid(cell("x"), 'id="ContentPlaceHolder2_GridView35"'),
        None,
    ),
    "id on other attribute": (grid(cell("x"), 'data-id="GridView35"'), None),
    "id on other element": (
        f'<div id="GridView35"><table>{cell("x")}</table></div>',
        None,
    ),
    "id in single quotes": (
        grid(cell("x"), "id='GridView35'") + grid(cell("y")),
        [["x"]],
    ),
    "first of two": (grid(cell("x")) + grid(cell("y")), [["x"]]),
    "inside a frame": (f"<table>{cell(grid(cell('x')))}</table>", [["x"]]),
    "decoy in comment": (f"<!-- {grid(cell('x'))} -->{grid(cell('y'))}", [["y"]]),
    "decoy in script": (
        f"<script>a = '{grid(cell('x'))}'</script>{grid(cell('y'))}",
        [["y"]],
    ),
    "markup": (
        grid(cell(' <a title="a > b">A</a> &amp; <b>B</b><br>C ')),
        [["A & BC"]],
    ),
    "hidden": (
        grid(cell("a<!-- <td>x</td> --><style>b{}</style><script>1<2</script>")),
        [["a"]],
    ),
    "padding": (grid(cell("\u3000\t&nbsp;a  \n b\u2003\x85")), [["a  \n b"]]),
    "blank": (grid(cell("&nbsp;")), [[""]]),
    "decoded once": (grid(cell("&amp;lt; &lt;td&gt;")), [["&lt; <td>"]]),
    "rare entities": (grid(cell("&eacute;&#39;&#x6771;&quot;")), [["é'東\""]]),
    "row header": (grid("<tr><th>x</th><td>y</td></tr>"), [["y"]]),
    "upper-case tags": ('<TABLE ID="GridView35"><TR><TD>x</TD></TR></TABLE>', [["x"]]),
    "pager": (
        grid(cell("<table><tr><td>1</td><td>2</td></tr></table>") + cell("x")),
        [["12", "1", "2"], ["1", "2"], ["x"]],
    ),
    "cut short": ('<table id="GridView35"><tr><td>x', [["x"]]),
    "odd declaration": ("<![what]>" + grid(cell("x")), [["x"]]),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = [
        capture(i, "07:00", html=html) for i, (html, _) in enumerate(CASES.values())
    ]
    rows = extract_grid(captures_frame(spark, *pages)).orderBy("capture_id").collect()
    return {name: row.rows for name, row in zip(CASES, rows)}


@pytest.mark.parametrize("name", CASES)
def test_extracts_grid_rows(extracted, name):
    assert extracted[name] == CASES[name][1]


def assert_equals_standard_parser(captures):
    pages = {row.capture_id: row for row in captures.collect()}
    with patch("gridsnap.operators.pages.SHORT_PAGE_BYTES", 0):
        regex_df = extract_grid(captures)
    for row in extract_grid(captures).collect() + regex_df.collect():
        expected = read_grid(pages[row.capture_id].html, SPECS[row.report].grid_id)
        actual = None if row.rows is None else {"header": row.header, "rows": row.rows}
        assert actual == expected, pages[row.capture_id].html


def test_regex_parser_matches_standard_parser_on_malformed_pages(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        " ",
        "\x1f",
        ">",
        "&amp;",
        "&nbsp;",
        "&lt;",
        "<b>",
        "</b>",
        "<br>",
    ]
    fragments += ["<track>", "<thead>"]
    fragments += [
        '<i title=">">',
        "<!-- </td> -->",
        "<script><td></script>",
        "<style></tr></style>",
    ]
    # Synthetic fragments inserted at random offsets to corrupt a page.
    noise = [
        "<",
        "&",
        "&amp",
        "<td>",
        "</td>",
        "<tr>",
        "</tr>",
        "<table>",
        "</table>",
        "<!--",
    ]
    noise += [
        "-->",
        "<script>",
        '"',
        "<TD>",
        "<th>",
        '<i title="<td>">',
        grid(""),
        "<!-->",
    ]

    def random_content():
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    def random_cell_body(depth):
        table_count = rng.choices([0, 1, 2], [20, 3, 1])[0] if depth < 2 else 0
        nested = [
            grid(random_rows(depth + 1), 'class="a"') + random_content()
            for _ in range(table_count)
        ]
        return random_content() + "".join(nested)

    def random_row(depth):
        tags = rng.choices(["td", "td", "td", "th"], k=rng.randrange(4))
        return (
            "<tr>"
            + "".join(f"<{tag}>{random_cell_body(depth)}</{tag}> " for tag in tags)
            + "</tr>"
        )

    def random_rows(depth):
        return "".join(
            random_row(depth) + random_content() for _ in range(rng.randrange(4))
        )

    def random_html():
        text = random_content() + grid(random_rows(0))
        offset = rng.randrange(len(text))
        return (
            text
            if rng.random() < 0.4
            else text[:offset] + rng.choice(noise) + text[offset:]
        )

    captures = captures_frame(
        spark, *[capture(i, "07:00", html=random_html()) for i in range(6000)]
    )
    markups = values(captures, extract_grid_markup(F.col("html"), "GridView35"))
    assert 2000 < sum(map(bool, markups)) < 5000
    assert sum("<table" in markup for markup in markups) > 200
    assert_equals_standard_parser(captures)


def test_regex_parser_matches_standard_parser_on_sample_data(spark, sample_dir):
    assert_equals_standard_parser(read_data_dir_captures(spark, sample_dir))


def test_short_and_long_page_paths_parse_identically(spark):
    padded = grid(
        cell(f"{WHITE_SPACE}x{WHITE_SPACE}") + cell(f"{WHITE_SPACE}&lt;{WHITE_SPACE}")
    )
    texts = [padded, *(html for html, _ in CASES.values())]
    pages = [capture(i, "07:00", html=html) for i, html in enumerate(texts)]
    assert_equals_standard_parser(captures_frame(spark, *pages))


def test_batch_parsing_is_unaffected_by_adjacent_malformed_pages():
    names = ["no rows", "markup", "hidden", "rare entities", "pager", "inside a frame"]
    malformed = [
        grid("<tr><td>x"),
        grid("</td></tr>"),
        '<a title="',
        "<!--",
        "<script>",
        None,
    ]
    pages = [
        html
        for name, bad_html in zip(names, malformed)
        for html in (bad_html, CASES[name][0])
    ]
    parsed_indices, grids = parse_well_formed_grids(
        pa.array(pages), pa.array(["GridView35"] * len(pages))
    )
    assert parsed_indices.tolist() == list(range(1, len(pages), 2))
    assert grids.field("rows").to_pylist() == [CASES[name][1] for name in names]


@pytest.mark.parametrize(
    "pages", [[], [None], [""], ["<"], [grid("")], [grid(cell(""))]]
)
def test_batched_grid_handles_batches_without_cell_text(pages):
    grid_ids = ["GridView35"] * len(pages)
    actual = batched_grid.func(
        pa.array(pages, pa.string()), pa.array(grid_ids, pa.string())
    )
    assert actual.to_pylist() == list(map(read_grid, pages, grid_ids))


def test_invalid_utf8_byte_is_replaced(spark):
    html = F.lit(grid(cell("caf\xe9")).encode("latin-1")).cast("string")
    captures = captures_frame(spark, capture(1, "07:00")).withColumn("html", html)
    assert extract_grid(captures).first().rows == [["caf\ufffd"]]


def test_batched_grid_replaces_invalid_utf8_like_spark(spark):
    # Random byte strings, nearly all of which are invalid UTF-8.
    rng = random.Random(4)
    alphabet = b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe4\xed\xf0\xf4\xff"
    texts = [b"a%bz" % bytes(rng.choices(alphabet, k=5)) for _ in range(3000)]
    binary_df = spark.createDataFrame(zip(texts), "text binary")
    expected = [
        [[text]] for (text,) in binary_df.select(F.col("text").cast("string")).collect()
    ]
    pages = pa.array(
        [None, *(grid(cell("?")).encode().replace(b"?", text) for text in texts)]
    )
    actual = batched_grid.func(
        pages.view(pa.string()), pa.array(["GridView35"] * len(pages))
    )
    assert [page and page["rows"] for page in actual.to_pylist()] == [None, *expected]


def test_all_whitespace_characters_are_stripped(spark):
    contents = [
        f"{WHITE_SPACE}{text}{WHITE_SPACE}" for text in ("", "x", "&lt;", "\ufeff")
    ]
    captures = captures_frame(
        spark, capture(1, "07:00", html=grid("".join(map(cell, contents))))
    )
    assert extract_grid(captures).first().rows == [[""], ["x"], ["<"], ["\ufeff"]]


def test_large_grid_is_fully_parsed_in_the_jvm(spark):
    rows = [lag_cells(f"T{i}") for i in range(30_000)]
    captures = captures_frame(spark, capture(1, "07:00", rows))
    assert (
        captures.where(extract_grid_markup(F.col("html"), "GridView35") != "").count()
        == 1
    )
    assert (
        extract_lag_records(parse_pages(captures))
        .select("store_code")
        .distinct()
        .count()
        == 30_000
    )


def test_first_matching_outcome_takes_precedence(spark):
    rows = [lag_cells()]
    expected = [
        (capture(0, "07:00", rows, fetch_error=""), "failed", 0),
        (
            capture(1, "07:00", report="pos", alert_text="x", fetch_error="x"),
            "failed",
            0,
        ),
        (capture(2, "07:00", rows, report="kiosk", alert_text=""), "alert", 0),
        (capture(3, "07:00", rows * 2, alert_text="x"), "data", 2),
        (
            capture(4, "07:00", report="other", html=page_html("sync", rows)),
            "no_grid",
            0,
        ),
        (capture(5, "07:00", html=grid("")), "no_rows", 0),
        (capture(6, "07:00", []), "header_only", 0),
        (capture(7, "07:00", [[""]]), "data", 1),
    ]
    pages = parse_pages(captures_frame(spark, *[row for row, _, _ in expected] * 2))
    assert values(pages, "capture_id", "outcome", "cell_rows") == [
        (row["capture_id"], outcome, count) for row, outcome, count in expected
    ]


def test_pages_are_repartitioned_only_when_underpartitioned(spark, sample_dir):
    cores = spark.sparkContext.defaultParallelism
    assert (
        parse_pages(read_data_dir_captures(spark, sample_dir)).rdd.getNumPartitions()
        == cores
    )
    partitioned_df = spark.range(100, numPartitions=cores + 1)
    assert ensure_parallelism(partitioned_df) is partitioned_df


def test_filtering_records_does_not_reparse_pages(spark, sample_dir):
    records = extract_lag_records(
        parse_pages(read_data_dir_captures(spark, sample_dir))
    ).where("lag_minutes > 60")
    plan = physical_plan(records)
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("regexp_extract(") <= len(SPECS)
