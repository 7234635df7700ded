"""Different texts with the same id remain distinct, even when their 32-bit hashes collide."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridsnap.llm.decontamination import drop_contaminated
from gridsnap.llm.simhash import drop_near_duplicates
from gridsnap.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.builders import row_multiset, documents, table


@pytest.fixture(scope="module")
def twins(spark):
    """Return two synthetic null-id rows whose text hashes collide; 300,000 rows yield about ten such pairs."""
    digests = (F.sha2(F.concat(F.lit(salt), "id"), 512) for salt in "ab")
    texts = spark.range(300_000).select(F.concat_ws(" ", *digests).alias("text"))
    pairs = (
        texts.groupBy(F.hash("text"))
        .agg(F.min("text"), F.max("text"))
        .toDF("hash", "a", "b")
    )
    return [(None, text) for text in pairs.where("a < b").orderBy("hash").first()[1:]]


def test_near_dedup_keeps_both_rows_on_hash_collision(spark, twins):
    assert row_multiset(
        drop_near_duplicates(documents(spark, twins)).select("doc_id", "text")
    ) == row_multiset(twins)


def test_decontamination_keeps_clean_row_on_hash_collision(spark, twins):
    benchmark = table(spark, twins[:1], "item_id long, text string")
    decontaminated = drop_contaminated(documents(spark, twins), benchmark)
    assert row_multiset(decontaminated.select("doc_id", "text")) == row_multiset(
        twins[1:]
    )


def test_substring_dedup_preserves_unique_text_on_hash_collision(spark, twins):
    rows = [*twins, (0, twins[0][1])]
    assert row_multiset(
        remove_duplicate_substrings(documents(spark, rows))
    ) == row_multiset(brute_force.find_repeated_spans(rows, 200))
