"""Aggregations for the share of events or people covered by a cohort, with subtotals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, combinations
from operator import and_, mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    get,
    grouping,
    lit,
    try_divide,
    when,
)

from cohortgauge.functions.measures import total
from cohortgauge.operators.frames import fill_missing_keys, alias_columns

POOLED = "All"

Grains = Sequence[Sequence[str]]


def all_grains(*dimensions: str) -> Grains:
    """Return every subset of the dimensions, from the grand total to the finest grain."""
    sizes = range(len(dimensions) + 1)
    return [grain for size in sizes for grain in combinations(dimensions, size)]


def _get_dimensions(grains: Grains) -> list[str]:
    return list(dict.fromkeys(chain.from_iterable(grains)))


def margins(df: DataFrame, grains: Grains, **measures: Column) -> DataFrame:
    """Aggregate at several grains in one pass using grouping sets.

    Rolled-up dimensions are cast to string and labelled ``All`` in subtotal rows. Null values stay
    null, so an unknown category is never mistaken for a subtotal.
    """
    dimensions = _get_dimensions(grains)
    rollup_cols = [
        name for name in dimensions if not all(name in grain for grain in grains)
    ]
    grouping_flags = {f"_pools_{name}": grouping(name) == 1 for name in rollup_cols}
    grouped = df.groupingSets([list(grain) for grain in grains], *dimensions)
    labels = {
        name: when(col(f"_pools_{name}"), POOLED).otherwise(col(name).cast("string"))
        for name in rollup_cols
    }
    return (
        grouped.agg(*alias_columns(**measures, **grouping_flags))
        .withColumns(labels)
        .drop(*grouping_flags)
    )


def distinct_entity_values(
    df: DataFrame, entity_col: str, value_col: str, values: Sequence
) -> DataFrame:
    """Return distinct (entity, value) pairs for non-null entities and a small set of ``values``.

    Unlike ``distinct``, this leaves the rows partitioned by the entity alone, so a join on it
    needs no further shuffle.
    """
    present_values = [when(bool_or(col(value_col) == value), value) for value in values]
    grouped = df.filter(col(entity_col).isNotNull()).groupBy(entity_col)
    value_arrays = grouped.agg(array(*present_values).alias(value_col))
    return value_arrays.select(entity_col, explode(value_col).alias(value_col)).filter(
        col(value_col).isNotNull()
    )


def count_distinct_cube(
    df: DataFrame, entity_col: str, dimensions: Mapping[str, Sequence], flag_col: str
) -> DataFrame:
    """Count distinct entities, in total (``n``) and ``flagged``, for every subset of the dimensions.

    ``dimensions`` lists each column's possible non-null values; labels are as in ``margins``.
    ``df`` must have only a few rows per entity, all with the same ``flag_col``. Distinct counts are
    not additive, so each entity's cells and subtotals are encoded as IDs and deduplicated in an array.
    """
    # Cell IDs are mixed-radix, one digit per dimension: 0 for null, then the values, then POOLED.
    labels = {
        name: [None, *map(str, values), POOLED] for name, values in dimensions.items()
    }
    strides = dict(zip(labels, accumulate(map(len, labels.values()), mul, initial=1)))
    digits = {
        name: coalesce(array_position(lit(list(values)), col(name)), lit(0)).cast("int")
        for name, values in dimensions.items()
    }

    def build_cell_id_sql(grain: Sequence[str]) -> str:
        grain_digits = {
            name: name if name in grain else len(labels[name]) - 1 for name in labels
        }
        return " + ".join(f"{grain_digits[name]} * {strides[name]}" for name in labels)

    cell_ids = expr(f"array({', '.join(map(build_cell_id_sql, all_grains(*labels)))})")
    decoded = {
        name: get(lit(values), expr(f"int(_cell div {strides[name]} % {len(values)})"))
        for name, values in labels.items()
    }
    return (
        df.withColumns(digits)
        .groupBy(entity_col, flag_col)
        .agg(array_distinct(flatten(collect_list(cell_ids))).alias("_cells"))
        .select(flag_col, explode("_cells").alias("_cell"))
        .groupBy("_cell")
        .agg(*alias_columns(flagged=count_if(flag_col), n=F.count("*")))
        .select(*alias_columns(**decoded), "flagged", "n")
    )


@dataclass(frozen=True)
class Rate:
    """Column names for a rate, its numerator (``part``) and its denominator (``whole``).

    Coarser rates always come from summed counts, never from averaging finer rates.
    """

    part: str
    whole: str
    name: str = "coverage"

    def derive(self, counts: DataFrame) -> DataFrame:
        """Add the rate column to a table of counts; it is null where the denominator is 0."""
        return counts.withColumn(self.name, try_divide(self.part, self.whole))

    def count(
        self, df: DataFrame, flag_col: str, group_cols: Sequence[str]
    ) -> DataFrame:
        """Compute the share of each group's rows where ``flag_col`` is true."""
        counts = {self.part: count_if(flag_col), self.whole: F.count("*")}
        return self.derive(df.groupBy(*group_cols).agg(*alias_columns(**counts)))

    def pool(self, cells: DataFrame, group_cols: Sequence[str | Column]) -> DataFrame:
        """Roll up cells to a coarser grain, ignoring null counts."""
        return self.derive(
            cells.groupBy(*group_cols).agg(*alias_columns(**self._totals()))
        )

    def margins(self, cells: DataFrame, grains: Grains) -> DataFrame:
        """Roll up cells to each grain and a grand total, which is present even for empty input."""
        dimensions = _get_dimensions(grains)
        report = fill_missing_keys(
            margins(cells, [(), *grains], **self._totals()),
            expected=[[POOLED] * len(dimensions)],
            keys=", ".join(f"{name} string" for name in dimensions),
            zero=[self.part, self.whole],
        )
        return self.derive(report)

    def _totals(self) -> dict[str, Column]:
        return {self.part: total(self.part), self.whole: total(self.whole)}


def count_funnel_stages(
    df: DataFrame, stages: Mapping[str, Column], group_cols: Sequence[str | Column]
) -> DataFrame:
    """Count the rows that pass each condition and all preceding ones, with one column per stage."""
    cumulative_conditions = accumulate(stages.values(), and_)
    counts = {
        name: count_if(condition)
        for name, condition in zip(stages, cumulative_conditions)
    }
    return df.groupBy(*group_cols).agg(*alias_columns(**counts))


def share_within_group(count_col: str, group_cols: Sequence[str]) -> Column:
    """Return each cell's share of its group total. Intended for tables with few cells per group."""
    return try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*group_cols)))
