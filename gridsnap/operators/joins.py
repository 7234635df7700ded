"""Join and union helpers that preserve parallelism under data skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str] | Mapping[str, Column],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, using null-safe equality.

    `on` names the join keys in `other`; as a mapping, it also gives the expression over `rows`
    that each key must equal. `where` is an additional join condition over both sides.

    There is no broadcast hint: Spark broadcasts `other` automatically if it is small enough.
    Otherwise, adaptive query execution (AQE) splits a skewed key across tasks, but only if each
    side comes directly from its own shuffle and no downstream step relies on the join's
    partitioning. A plain join to an aggregate on the same keys violates the first condition, and
    grouping afterwards violates the second. Null-safe keys are hashed differently from any
    grouping keys, which satisfies both.
    """
    join_keys = on if isinstance(on, Mapping) else {name: F.col(name) for name in on}
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    conditions = [
        expr.eqNullSafe(F.col(key_aliases[name])) for name, expr in join_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = rows.join(
        other.withColumnsRenamed(key_aliases), reduce(and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
