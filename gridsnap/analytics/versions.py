"""Program version history for POS terminals and kiosks.

`versions` is always the union of both daily tables in a common schema. Window functions here run
on rows already aggregated to one per calendar day, so partition size is bounded by the number of
days, even for hot keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsnap.functions.choices import (
    capture_sort_key,
    case_when,
    has_status,
    has_store,
    is_report,
)
from gridsnap.functions.times import day_of, explode_date_range
from gridsnap.functions.versions import version_key
from gridsnap.operators.joins import lookup
from gridsnap.operators.markers import latest_markers
from gridsnap.operators.pages import is_dialog
from gridsnap.operators.records import is_accepted
from gridsnap.operators.series import (
    count_of_rows,
    max_of,
    min_of,
    with_running_aggregates,
    with_lead,
)
from gridsnap.session import checkpoint
from gridsnap.specs import STATUS_OUTDATED, VERSION_REPORTS, ReportSpec

_AUDIT_KEYS = ["report", "portal_id"]
_AUDIT_DAY_KEYS = [*_AUDIT_KEYS, "day"]
_INSTALLATION_KEYS = [*_AUDIT_KEYS, "store_code", "program"]


def is_outdated() -> Column:
    """Return a predicate matching version rows with a store code and an outdated status."""
    return has_store() & has_status(STATUS_OUTDATED)


def version_spread(versions: DataFrame) -> DataFrame:
    """Count stores per program version and day, along with the newer versions seen by that day."""
    program_keys = ["report", "program"]
    distribution = checkpoint(
        _with_day(versions)
        .where(has_store())
        .groupBy("report", "day", "program", "version")
        .agg(F.count_distinct("store_code").alias("stores"))
        .withColumn("value", version_key(F.col("version")))
    )
    numeric_versions = distribution.dropna(subset="value")
    first_seen = numeric_versions.groupBy(*program_keys, "value").agg(
        F.min("day").alias("first_day")
    )
    program_days = numeric_versions.groupBy(program_keys).agg(
        F.collect_set("day").alias("days")
    )
    known_days = F.filter("days", lambda day: day >= F.col("first_day"))
    known_versions = lookup(first_seen, program_days, program_keys).select(
        *program_keys, "value", F.explode(known_days).alias("day")
    )
    major_minor = F.slice("value", 1, 2)
    ranked_versions = with_running_aggregates(
        known_versions,
        [*program_keys, "day"],
        ["value"],
        major_minor,
        after={"newer_versions": count_of_rows()},
    )
    return lookup(
        distribution, ranked_versions, [*program_keys, "day", "value"], "left"
    ).drop("value")


def outdated_streaks(versions: DataFrame) -> DataFrame:
    """Find runs of consecutive audit days on which a store's program was outdated."""
    dated_versions = _with_day(versions)
    recency_rank = F.row_number().over(
        Window.partitionBy(_AUDIT_KEYS).orderBy(F.desc("day"))
    )
    audits = (
        dated_versions.select(_AUDIT_DAY_KEYS)
        .distinct()
        .withColumn("age", recency_rank)
    )
    outdated_days = (
        dated_versions.where(is_outdated())
        .select(*_INSTALLATION_KEYS, "day")
        .distinct()
    )
    later_clean_audits = F.col("age") - F.row_number().over(
        Window.partitionBy(_INSTALLATION_KEYS).orderBy("age")
    )
    return (
        lookup(outdated_days, audits, _AUDIT_DAY_KEYS)
        .withColumn("later_clean_audits", later_clean_audits)
        .groupBy(*_INSTALLATION_KEYS, "later_clean_audits")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("audit_days"),
            (F.col("later_clean_audits") == 0).alias("still_open"),
        )
        .drop("later_clean_audits")
    )


def version_timeline(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 version history per store and program, without gaps or overlaps."""
    latest_version = F.max(F.struct("loaded_at", "version"))["version"]
    installation_window = Window.partitionBy(_INSTALLATION_KEYS).orderBy("day")
    return (
        _with_day(versions)
        .where(has_store() & (F.col("version") != ""))
        .groupBy(*_INSTALLATION_KEYS, "day")
        .agg(latest_version.alias("version"))
        .withColumn("previous_version", F.lag("version").over(installation_window))
        .where(~F.col("version").eqNullSafe(F.col("previous_version")))
        .select(
            *_INSTALLATION_KEYS,
            F.col("day").alias("valid_from"),
            F.lead("day").over(installation_window).alias("valid_to"),
            "version",
            "previous_version",
        )
    )


def find_intraday_fixes(pages: DataFrame) -> DataFrame:
    """Find programs flagged as outdated during a day but not on that day's last accepted page."""
    flags = case_when(
        F.col("report"),
        {spec.report: _extract_outdated_programs(spec) for spec in VERSION_REPORTS},
    )
    day = day_of("captured_at").alias("day")
    order_cols = ["captured_at", "capture_id"]
    loads = pages.where(is_accepted()).select(
        *_AUDIT_KEYS, day, *order_cols, flags.alias("flags")
    )
    loads = with_lead(
        loads,
        _AUDIT_DAY_KEYS,
        order_cols,
        F.hour("captured_at"),
        "captured_at",
        "next_at",
    )
    return (
        loads.select("*", F.inline("flags"))
        .groupBy(*_AUDIT_DAY_KEYS, "store_code", "program")
        .agg(
            F.min("captured_at").alias("first_seen_at"),
            F.max("captured_at").alias("last_seen_at"),
            F.max_by("next_at", capture_sort_key()).alias("gone_at"),
        )
        .dropna(subset="gone_at")
    )


def check_dialogs(pages: DataFrame) -> DataFrame:
    """Validate each dialog against the previous and next accepted pages of the same day.

    If both pages list a store with the same outdated program and version, it was almost certainly
    outdated in between, so the verdict is `contradicted`. The verdict is `plausible` if there is
    no such store, and `unknown` if either page is missing.
    """
    flags = case_when(
        F.col("report"),
        {spec.report: _extract_outdated_programs(spec) for spec in VERSION_REPORTS},
    )
    capture_cols = ["capture_id", "portal_id", "report", "captured_at", "alert_text"]
    derived_cols = [day_of("captured_at").alias("day"), is_accepted().alias("witness")]
    audit_pages = pages.where(is_accepted() | is_dialog()).select(
        *capture_cols, *derived_cols, flags.alias("flags")
    )
    audit_pages = checkpoint(audit_pages)

    accepted_sort_key = F.when(F.col("witness"), capture_sort_key())
    pair_keys = ["before", "after"]
    events = with_running_aggregates(
        audit_pages.drop("flags"),
        _AUDIT_DAY_KEYS,
        ["captured_at", "capture_id"],
        F.hour("captured_at"),
        before={"before": max_of(accepted_sort_key)},
        after={"after": min_of(accepted_sort_key)},
    )
    adjacent_ids = {side: F.col(side)["capture_id"] for side in pair_keys}
    dialogs = checkpoint(events.where(~F.col("witness")).withColumns(adjacent_ids))

    page_flags = audit_pages.select("capture_id", F.explode("flags")).distinct()
    previous_flags = page_flags.toDF("before", "flag").join(
        dialogs.select(pair_keys).distinct(), "before"
    )
    shared_flags = previous_flags.join(
        page_flags.toDF("after", "flag"), ["after", "flag"]
    )
    store_counts = shared_flags.groupBy(pair_keys).agg(
        F.count_distinct("flag.store_code").alias("stores")
    )
    outdated_count = F.when(
        F.col("before").isNotNull() & F.col("after").isNotNull(), F.zeroifnull("stores")
    )
    verdict = (
        F.when(outdated_count > 0, "contradicted")
        .when(outdated_count == 0, "plausible")
        .otherwise("unknown")
    )
    return lookup(dialogs, store_counts, pair_keys, "left").select(
        *capture_cols,
        *(F.col(side).alias(f"{side}_capture_id") for side in pair_keys),
        outdated_count.alias("still_outdated"),
        verdict.alias("verdict"),
    )


def compute_daily_verdicts(
    versions: DataFrame,
    markers: DataFrame,
    timetables: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Classify each scheduled report and day as `all_clear`, `outdated`, `clean` or `unchecked`."""
    join_keys = ["portal_id", "report", "day"]
    in_date_range = F.col("day").between(start_date, end_date)
    scheduled = timetables.where(is_report(VERSION_REPORTS)).withColumn(
        "day", explode_date_range(start_date, end_date)
    )
    daily_stats = (
        _with_day(versions)
        .where(in_date_range)
        .groupBy(join_keys)
        .agg(
            F.count_distinct(F.when(is_outdated(), F.col("store_code"))).alias(
                "outdated"
            ),
            F.max("loaded_at").alias("listed_at"),
        )
    )
    verdict = (
        F.when(
            F.col("cleared_at") >= F.coalesce("listed_at", "cleared_at"), "all_clear"
        )
        .when(F.col("outdated") > 0, "outdated")
        .when(F.col("listed_at").isNotNull(), "clean")
        .otherwise("unchecked")
    )
    outdated_stores = F.zeroifnull("outdated").alias("outdated_stores")
    return (
        scheduled.join(daily_stats, join_keys, "left")
        .join(latest_markers(markers).where(in_date_range), join_keys, "left")
        .select(*join_keys, outdated_stores, "cleared_at", verdict.alias("verdict"))
    )


def _with_day(versions: DataFrame) -> DataFrame:
    return versions.withColumn("day", day_of("loaded_at"))


def _extract_outdated_programs(spec: ReportSpec) -> Column:
    """Return an array of (store_code, program, version) structs for a page's outdated rows."""

    def get_cell(cells: Column, name: str) -> Column:
        return F.get(cells, spec.names.index(name))

    def extract_if_outdated(cells: Column) -> Column:
        has_outdated_status = F.upper(get_cell(cells, "status")) == STATUS_OUTDATED
        fields = [
            get_cell(cells, name).alias(name)
            for name in ("store_code", "program", "version")
        ]
        return F.when(
            has_outdated_status & (get_cell(cells, "store_code") != ""),
            F.struct(fields),
        )

    return F.array_compact(F.transform("rows", extract_if_outdated))
