"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' own columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "key row task rank number place count start end length spans score verdict prediction findings"
    " fingerprint component node token window label words part total messages block floor a.b"
).split()

# Null, empty, whitespace-only and non-ASCII texts, a duplicate row, null IDs and a non-unique ID.
EDGE_CASE_DOCS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, "Ünïcödé ÉÉ 漢字 😀 no break\x00nul"),
    (-5, "said twice over"),
    (-5, "said twice over"),
    (None, "the first without an id"),
    (None, "another one that lacks it"),
    (-6, "one id and a text"),
    (-6, "the same id but other words"),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str, parts: int = 3
) -> DataFrame:
    """Create a DataFrame with `parts` partitions and extra columns to test name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    data = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra = [
        F.lit("extra").alias(name)
        for name in CLASHING_COLUMNS
        if name not in schema.names
    ]
    return spark.createDataFrame(data).repartition(parts).select("*", *extra)


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    return table(spark, rows, "doc_id long, text string", parts)


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri po an el"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def row_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return rows as a multiset, converting lists and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def consecutive_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive integers into maximal half-open ranges."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
