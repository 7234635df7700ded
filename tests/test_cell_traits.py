"""Tests for counting and scoring cell traits within Spark tasks, using synthetic edge-case cells."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridsnap.functions.cells import parse_timestamp
from gridsnap.functions.times import seconds_between
from gridsnap.models.column_looks import ColumnProfiles
from gridsnap.operators.pages import parse_pages
from gridsnap.session import stored
from tests.builders import DAY, row_multiset, capture, captures_frame, physical_plan

CELLS = [
    *(
        "",
        "T01",
        "straße",
        "ǅÉé東",
        "😀7",
        "٣4",
        "-45",
        "2024-3-01 06:00:00",
        f"{DAY} 24:00:00",
    ),
    *(
        f"{DAY} {time}"
        for time in ("06:53:00", "06:59:60", "07:00:00", "07:01:00", "06:29:00")
    ),
    *(
        f"{day} 00:00:00"
        for day in ("0000-01-01", "0001-01-01", "2023-02-29", "9999-12-31")
    ),
]


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(2)
    grids = [
        [rng.choices(CELLS, k=7) for _ in range(40)] + [[""] * 7, ["1"]]
        for _ in range(3)
    ]
    captures = [
        capture(capture_id, "07:00", rows)
        for capture_id, rows in enumerate([*grids, [], [["1"]]])
    ]
    return stored(parse_pages(captures_frame(spark, *captures)), "pages")


def test_trait_counts_match_spark_reference_implementation(pages):
    def bucket_lag(reference_time):
        minutes = (
            seconds_between(F.get("times", "position"), reference_time).cast("double")
            / 60
        )
        return (F.signum(minutes) * F.ceil(F.log2(1 + F.abs(minutes)))).cast("string")

    shape = text = F.col("text")
    for pattern, symbol in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\d+", "9")):
        shape = F.regexp_replace(shape, pattern, symbol)
    latest_time = F.when(F.size(F.array_compact("times")) > 1, F.array_max("times"))
    value = F.coalesce(
        F.concat(F.lit("behind "), bucket_lag(latest_time)), F.upper(text)
    )
    start = F.coalesce(
        bucket_lag("captured_at"), F.concat_ws(" ", text.substr(1, 1), F.length(text))
    )
    traits = {"shape": shape, "value": value, "start": start}
    hashes = [
        F.pmod(F.xxhash64(F.lit(kind), trait), 2**18) for kind, trait in traits.items()
    ]
    expected = (
        pages.withColumn("cells", F.explode("rows"))
        .where("size(cells) = 7 AND array_max(cells) <> ''")
        .withColumn("times", F.transform("cells", lambda cell: parse_timestamp(cell)))
        .select("*", F.posexplode("cells").alias("position", "text"))
        .select(F.explode(F.array(hashes)).alias("trait"), "position")
    )
    actual = (
        ColumnProfiles.learn(pages)
        .traits.select("trait", F.posexplode("seen"))
        .where("col > 0")
    )
    assert row_multiset(actual) == row_multiset(
        expected.groupBy("trait", "position").count()
    )


def test_scoring_does_not_shuffle(pages):
    scored = ColumnProfiles.learn(pages).score(pages, were_learned=True)
    assert "Exchange hashpartitioning" not in physical_plan(scored)
    scores = {row.capture_id: row.scores for row in scored.collect()}
    assert sorted(scores) == [0, 1, 2, 4] and scores[4][0] == [2, 0, 0, 0, 0, 0, 0]
