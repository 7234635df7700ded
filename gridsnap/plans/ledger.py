"""Ledgers that track which captures have been applied to each table and which are still pending.

An entry must be retained longer than its rows, or a redelivered page would reinsert them. Once a
day has expired, little more than its capture ids is needed, so these are compacted into bitmaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsnap.functions.times import day_of
from gridsnap.operators import copies
from gridsnap.operators.carry_forward import meets_staging
from gridsnap.operators.copies import DELIVERY
from gridsnap.operators.history import is_sync_failure
from gridsnap.operators.id_sets import (
    block_cardinality,
    join_id_blocks,
    encode_id_blocks,
)
from gridsnap.operators.joins import lookup, union_all
from gridsnap.operators.pages import is_load
from gridsnap.operators.replacement import drop_superseded
from gridsnap.session import Metrics, compact, materialised, ensure_parallelism
from gridsnap.sources.catalog import LEDGERS, TableRoot
from gridsnap.sources.partitions import PartitionFilter, among, between_days

Parse = Callable[[DataFrame], DataFrame]


def loaded_captures(
    tables: TableRoot, target: str, within: PartitionFilter | None = None
) -> DataFrame:
    """Return the load ledger entries for one target table."""
    entries = tables["load_ledger"].read(within)
    return entries.where(F.array_contains("loaded_into", target)).drop("loaded_into")


def finished_in_partitions(
    tables: TableRoot, ledger_name: str, captures: DataFrame
) -> DataFrame:
    """Return the ledger's `capture_id` and `loaded_into` for these captures, and possibly others.

    Reads only the partitions for the captures' days and portals, and no page content.
    """
    ledger = tables[ledger_name]
    compacted = tables["folded_ledgers"]
    ids = captures.select("capture_id", "portal_id", "captured_at")
    partitions = ledger.around(ids) & among([{"ledger": ledger_name}])
    entry_dfs = [ledger.read(partitions)]
    if compacted.filled(partitions):
        entry_dfs.append(
            join_id_blocks(
                ids, compacted.read(partitions), {"day": day_of("captured_at")}
            )
        )
    return union_all(df.select("capture_id", "loaded_into") for df in entry_dfs)


def compact_ledgers(tables: TableRoot, horizon: date) -> None:
    """Compact each ledger's entries before `horizon` into bitmaps where only the id is needed.

    The ids are written before the entries are deleted, so an interruption loses no captures.
    """
    expired_days = between_days(last=horizon - timedelta(days=1))
    for name in LEDGERS:
        ledger = tables[name]
        key = ["capture_id", "loaded_into"]
        ledger.recover()
        if not ledger.filled(expired_days):
            continue
        entries = compact(ledger.scan(expired_days))
        if name == "load_ledger":
            entries = lookup(
                entries,
                _entries_to_retain(entries, horizon).select(key),
                key,
                "left_anti",
            )
        with materialised(
            entries.select(*key, "day", F.lit(name).alias("ledger"))
        ) as expired:
            if not expired.isEmpty():
                tables["folded_ledgers"].merge(
                    encode_id_blocks(expired, ["ledger", "day", "loaded_into"])
                )
                drop_expired = partial(
                    lookup, other=expired.select(key), on=key, how="left_anti"
                )
                ledger.merge(keep=drop_expired, within=expired_days)


def ledger_sizes(tables: TableRoot) -> DataFrame:
    """Count full `entries` and entries compacted into bitmaps (`folded`) per `ledger` and `day`."""
    entry_dfs = [
        tables[name].scan().select(F.lit(name), "day", F.lit(1), F.lit(0))
        for name in LEDGERS
    ]
    blocks = (
        tables["folded_ledgers"]
        .read()
        .select("ledger", "day", F.lit(0), block_cardinality())
    )
    sizes = union_all(
        df.toDF("ledger", "day", "entries", "folded") for df in (*entry_dfs, blocks)
    )
    sums = [F.sum(name).alias(name) for name in ("entries", "folded")]
    return sizes.groupBy("ledger", "day").agg(*sums)


@contextmanager
def parse_unfinished(
    tables: TableRoot,
    ledger_name: str,
    captures: DataFrame,
    targets: Sequence[str],
    parse: Parse,
) -> Iterator[DataFrame]:
    """Yield parsed, deduplicated captures pending for any target, with their `finished` targets.

    A single scan of the ids finds both duplicates and processed captures. The smaller of two sets is
    then broadcast: the already recorded or duplicated captures, or the pending captures. Only ids
    are shuffled, unless both sets are too large to broadcast or duplicates are indistinguishable.
    Even then, nearly all processed pages are filtered out before the shuffle.
    """
    is_known = F.col("_done") != 0
    is_pending = F.col("_done") != (1 << len(targets)) - 1
    join_filters = {"left": is_known | (F.col("_copies") > 1), "inner": is_pending}
    metric_conditions = {**join_filters, "known": is_known, "alike": F.col("_alike")}
    metrics = Metrics(
        **{name: F.count_if(condition) for name, condition in metric_conditions.items()}
    )

    with materialised(
        metrics.watch(_capture_states(tables, ledger_name, captures, targets))
    ) as states:
        counts = metrics.of(states)
        join_type = min(join_filters, key=counts.get)
        lookup_df = states.where(join_filters[join_type])
        can_broadcast = counts[join_type] <= copies.BROADCAST_CAPTURES
        df, has_duplicates = (
            ensure_parallelism(captures) if DELIVERY in captures.columns else captures
        ), False
        if counts["known"] and not can_broadcast:
            df = copies.bloom_filter_captures(
                df, states.where(is_pending), counts["inner"]
            )
        if counts["known"] or (can_broadcast and counts["left"]):
            df = copies.filter_chosen_copies(
                df, F.broadcast(lookup_df) if can_broadcast else lookup_df, join_type
            )
            df = df.withColumn("_done", F.zeroifnull("_done")).where(is_pending)
        else:
            df, has_duplicates = df.withColumn("_done", F.lit(0)), counts["left"] > 0
        finished_targets = F.filter(
            F.lit(list(targets)), lambda _, bit: F.getbit("_done", bit) == 1
        )
        pages = parse(
            df.withColumn("finished", finished_targets).drop(DELIVERY, "_done")
        )
        yield (
            copies.deduplicate_captures(pages)
            if has_duplicates or counts["alike"]
            else pages
        )


def _capture_states(
    tables: TableRoot, ledger_name: str, captures: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Return, per capture, which duplicate to keep and a `_done` bitmask of finished targets."""
    df = captures.select(
        "capture_id", copies.delivery(captures), F.lit(0).alias("_done")
    )
    if tables[ledger_name].exists():
        entries = finished_in_partitions(tables, ledger_name, captures)
        df = df.union(
            entries.select(
                "capture_id", F.lit(None), _target_bitmask("loaded_into", targets)
            )
        )
    by_capture = compact(df).groupBy("capture_id")
    states = by_capture.agg(
        *copies.dedup_aggregates(), F.bit_or("_done").alias("_done")
    )
    return states.where(F.col("_copies") > 0)


def _target_bitmask(column_name: str, targets: Sequence[str]) -> Column:
    flags = (F.array_contains(column_name, target).cast("long") for target in targets)
    return sum(F.shiftleft(flag, bit) for bit, flag in enumerate(flags))


def _entries_to_retain(entries: DataFrame, horizon: date) -> DataFrame:
    """Return entries that are needed to handle late-arriving pages or whose rows have not expired.

    These are the failed sync runs, each day's latest load of a feed or report, and the lag pages
    whose cut-off is null or on or after `horizon`.
    """
    loads = entries.where(is_load())
    key = {name: F.col(name) for name in ("portal_id", "report", "day", "loaded_into")}
    latest_loads = drop_superseded(loads, loads, {**key, "feed": F.upper("feed")})
    is_unexpired = F.col("cut_off").isNull() | (day_of("cut_off") >= horizon)
    return latest_loads.union(
        entries.where(is_sync_failure() | (meets_staging() & is_unexpired))
    )
