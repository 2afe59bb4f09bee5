"""Maintain the death register by applying late registrations, corrections and cancellations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
)

from cohortgauge.functions.dates import parse_compact_date
from cohortgauge.operators.changes import build_upsert_query
from cohortgauge.operators.frames import explode_rows, alias_columns, union_by_name
from cohortgauge.operators.joins import flag_members
from cohortgauge.operators.ranking import top_row_per_group, with_running_totals
from cohortgauge.sources.tables import BatchAppendTable, AtomicSwapTable
from cohortgauge.sources.workspace import Workspace

VALUE_COLUMNS = (
    "nhsno",
    "dod",
    "dor",
    "dodyr",
    "dodmt",
    "ageinyrs",
    "sex",
    "pcdr",
    "cause_text",
)
CHANGE_TYPES = ("new", "amend", "cancel")
# The latest update to a death takes precedence; ties are broken by the highest update_id.
PRECEDENCE_COLUMNS = ("sent_at", "update_id")
# Compact once the change log exceeds this fraction of the base table's size, which bounds write
# amplification to a constant factor.
_COMPACTION_THRESHOLD = 0.5


def build_initial_entries(deaths: DataFrame) -> DataFrame:
    """Deduplicate deaths into initial entries with lower precedence than any update."""
    return deaths.dropDuplicates(["death_id"]).selectExpr(
        "death_id",
        *VALUE_COLUMNS,
        "CAST(NULL AS TIMESTAMP) AS sent_at",
        "CAST(NULL AS BIGINT) AS update_id",
        "false AS cancelled",
    )


def build_update_entries(updates: DataFrame) -> DataFrame:
    """Return updates with a valid change type, in the schema of ``build_initial_entries``."""
    change_type = col("change_kind")
    valid_updates = updates.filter(change_type.isin(*CHANGE_TYPES))
    return valid_updates.select(
        "death_id",
        *VALUE_COLUMNS,
        *PRECEDENCE_COLUMNS,
        (change_type == "cancel").alias("cancelled"),
    )


class DeathRegister:
    """Merge-on-read register stored as tables ``NAME_entries``, ``NAME_changes`` and view ``NAME``.

    A merge only appends to the change log, so write cost is proportional to the updates. The view
    applies the changes at read time, and they are periodically compacted into the entries table.
    The latest entry per death is retained, including cancellations as tombstones, so an older,
    late-arriving update can neither overwrite a newer one nor restore a cancelled death.
    """

    def __init__(
        self, workspace: Workspace, deaths: DataFrame, name: str = "death_register"
    ):
        """Open the workspace's register, initialising it from ``deaths`` if it does not exist."""
        self._spark = workspace.spark
        self._name = name
        entries_table = f"{name}_entries"
        changes_table = f"{name}_changes"
        self._entries = AtomicSwapTable(workspace, entries_table)
        if not self._entries.exists:
            self._entries.publish(build_initial_entries(deaths))
        schema = self._entries.read().schema
        self._changes = BatchAppendTable(workspace, changes_table, schema)
        self._merged = build_upsert_query(
            entries_table,
            changes_table,
            "death_id",
            schema.names[1:],
            PRECEDENCE_COLUMNS,
        )
        workspace.register_view(
            name,
            f"""SELECT death_id, {", ".join(VALUE_COLUMNS)}, update_id AS last_update_id
                FROM ({self._merged}) WHERE NOT cancelled""",
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates atomically. Merges are idempotent and order-independent."""
        latest_updates = top_row_per_group(
            build_update_entries(updates),
            ["death_id"],
            PRECEDENCE_COLUMNS,
            highest=True,
        )
        self._changes.publish(latest_updates)
        if self._changes.n_bytes > _COMPACTION_THRESHOLD * self._entries.n_bytes:
            # A crash between these two steps is safe because reapplying the changes is idempotent.
            self._entries.publish(self._spark.sql(self._merged))
            self._changes.retire()

    def read(self) -> DataFrame:
        """Return the non-cancelled deaths, each with the ``last_update_id`` that set its values."""
        return self._spark.table(self._name)


def build_version_history(deaths: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each death, with versions numbered from 1.

    ``valid_from`` is null for the initial version and ``valid_to`` is null for the current one.
    A cancellation closes a version without opening a new one.
    """
    changes = build_update_entries(updates).dropDuplicates(["update_id"])
    changes = changes.withColumn("adds_version", (~col("cancelled")).cast("int"))
    changes = with_running_totals(
        changes, ["death_id"], PRECEDENCE_COLUMNS, "adds_version"
    )

    first_change = changes.groupBy("death_id").agg(F.min("sent_at").alias("following"))
    initial_versions = build_initial_entries(deaths).join(
        first_change, "death_id", "left"
    )
    revisions = flag_members(
        changes,
        deaths.select("death_id"),
        "death_id",
        "had_original",
        skewed_like=updates,
    ).filter("NOT cancelled")
    versions = union_by_name(
        [
            initial_versions.withColumn("version", lit(1)),
            revisions.withColumn("version", expr("int(running) + int(had_original)")),
        ]
    )
    validity_columns = alias_columns(
        valid_from=col("sent_at"), valid_to=col("following")
    )
    return versions.select("death_id", "version", *validity_columns, *VALUE_COLUMNS)


def get_snapshot_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version history rows valid at ``as_of``, including updates sent at that time."""
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    is_unexpired = isnull("valid_to") | (col("valid_to") > as_of)
    return versions.filter(has_started & is_unexpired).drop("valid_from", "valid_to")


def count_revisions(deaths: DataFrame, updates: DataFrame) -> DataFrame:
    """Count deaths per month before and after the updates, with the numbers added and removed."""
    month = trunc(parse_compact_date("dod"), "month")
    baseline = deaths.groupBy("death_id").agg(
        *alias_columns(old_month=F.min(month), existed=lit(True))
    )
    changes = build_update_entries(updates).select(
        "death_id", *PRECEDENCE_COLUMNS, "cancelled", month.alias("new_month")
    )
    latest_changes = top_row_per_group(
        changes, ["death_id"], PRECEDENCE_COLUMNS, highest=True
    )
    joined = baseline.join(latest_changes, "death_id", "full")

    old_month = col("old_month")
    new_month = col("new_month")
    existed = isnotnull("existed")
    is_upserted = expr("cancelled IS FALSE")
    is_month_unchanged = existed & (
        isnull("cancelled") | (is_upserted & old_month.eqNullSafe(new_month))
    )
    flows = joined.select(
        explode_rows(
            {
                "death_month": old_month,
                "flow": when(is_month_unchanged, "stayed").when(existed, "left"),
            },
            {
                "death_month": new_month,
                "flow": when(is_upserted & ~is_month_unchanged, "entered"),
            },
        )
    )
    flow = col("flow")
    return (
        flows.filter(flow.isNotNull())
        .groupBy("death_month")
        .agg(
            *alias_columns(
                n_before=count_if(flow != "entered"),
                n_after=count_if(flow != "left"),
                n_added=count_if(flow == "entered"),
                n_removed=count_if(flow == "left"),
            )
        )
    )
