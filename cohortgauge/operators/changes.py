"""Apply and detect row-level inserts, updates and deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from cohortgauge.operators.frames import alias_columns
from cohortgauge.operators.joins import null_safe_join


def build_upsert_query(
    target_table: str,
    changes_table: str,
    key: str,
    value_cols: Sequence[str],
    order_by: Sequence[str],
) -> str:
    """Build upsert SQL that keeps the highest row by ``order_by`` per key; nulls sort lowest.

    The upsert is idempotent and order-independent, provided deletes are kept as tombstone rows.
    Only changed keys are ranked, so when the changes are small enough to broadcast, the rest of
    the table is not shuffled. The query is plain SQL, so it can be used to define a view.
    """
    columns = ", ".join([key, *value_cols])
    changed_keys_clause = f"(SELECT DISTINCT {key} FROM {changes_table}) USING ({key})"
    return f"""
        SELECT {columns} FROM {target_table} ANTI JOIN {changed_keys_clause}
        UNION ALL
        SELECT winner.* FROM (
            SELECT max_by(struct({columns}), struct({", ".join(order_by)})) AS winner
            FROM (SELECT {columns} FROM {target_table} SEMI JOIN {changed_keys_clause}
                  UNION ALL SELECT {columns} FROM {changes_table})
            GROUP BY {key})"""


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``existing_df``, using null-safe equality."""
    return null_safe_join(df, existing_df.select(*keys), keys, "left_anti")


def count_differences(
    old_df: DataFrame, new_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count the total, added and removed rows per group between two versions of a table.

    Whole rows are compared null-safely, so an update counts as one removal and one addition.
    Duplicates are counted. No join is used, and identical rows are partially aggregated in each
    task, however many there are.
    """
    is_new = col("_is_later")
    old_count = col("_before")
    new_count = col("_after")
    combined = old_df.withColumn("_is_later", lit(False))
    combined = combined.unionByName(new_df.withColumn("_is_later", lit(True)))
    row_counts = alias_columns(_before=count_if(~is_new), _after=count_if(is_new))
    totals = alias_columns(
        n_earlier=F.sum(old_count),
        n_added=F.sum(greatest(new_count - old_count, lit(0))),
        n_removed=F.sum(greatest(old_count - new_count, lit(0))),
        n_later=F.sum(new_count),
    )
    return (
        combined.groupBy(*old_df.columns)
        .agg(*row_counts)
        .groupBy(*group_cols)
        .agg(*totals)
    )
