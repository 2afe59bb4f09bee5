"""Flag, recoding and banding expressions. Nulls propagate unless documented otherwise."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, floor, get, when


def passes_all_rules(rules: Iterable[str]) -> Column:
    """Check that all named indicator columns equal 1. Nulls fail, so the result is never null."""
    return expr(" AND ".join(f"`{rule}` <=> 1" for rule in rules))


def if_else(condition: Column, true_value: object, false_value: object) -> Column:
    """Select a value by condition. Unlike ``when().otherwise()``, a null condition returns null."""
    return when(condition, true_value).when(~condition, false_value)


def top_code(value: Column, cap: int) -> Column:
    """Clip values to a maximum of ``cap``. Unlike ``least``, this preserves nulls."""
    return when(value > cap, cap).otherwise(value)


@dataclass(frozen=True)
class Bands:
    """Variable-width bands covering ``[break, next break)``. The last has no upper bound."""

    breaks: Sequence[int]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if not self.breaks or any(low >= high for low, high in pairwise(self.breaks)):
            raise ValueError(f"breaks must ascend without repeats: {list(self.breaks)}")
        if not len(self.breaks) == len(self.labels) == len(set(self.labels)):
            raise ValueError(
                f"each of the {len(self.breaks)} breaks needs a label of its own"
            )

    def label(self, value: Column) -> Column:
        """Return a value's band label, or null if the value is null or below the first break."""
        return self._pick(value, self.labels)

    def lower(self, value: Column) -> Column:
        """Return the lower bound of a value's band, for use as a sort key for the labels."""
        return self._pick(value, self.breaks)

    def _pick(self, value: Column, choices: Sequence) -> Column:
        descending_bands = zip(reversed(self.breaks), reversed(choices))
        return coalesce(
            *(when(value >= lower, choice) for lower, choice in descending_bands)
        )


def age_band(age: Column, width: int = 10, cap: int = 90) -> Column:
    """Map an age to one of ``age_band_labels``, or to null if the age is negative or null."""
    labels = ", ".join(f"'{label}'" for label in age_band_labels(width, cap))
    return get(expr(f"array({labels})"), floor(top_code(age, cap) / width).cast("int"))


def age_band_labels(width: int = 10, cap: int = 90) -> list[str]:
    """Return age band labels: by default ``0-9``, ``10-19``, up to the open-ended ``90+``."""
    if cap % width:
        raise ValueError("the open band must start at a multiple of the width")
    return [f"{lower}-{lower + width - 1}" for lower in range(0, cap, width)] + [
        f"{cap}+"
    ]


def is_missing(value: Column, *sentinels: object) -> Column:
    """Check whether a value is null or one of the sentinel codes for missing data."""
    return value.isNull() | value.isin(*sentinels)
