"""Raking, also known as iterative proportional fitting."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def rake(
    cells: DataFrame,
    group_cols: Sequence[str],
    margin_cols: Sequence[str],
    count_col: str,
    target_col: str,
    n_iter: int,
) -> DataFrame:
    """Add a ``weight`` column that calibrates the counts to the target totals on each margin.

    Weights start at 1, and each iteration rescales them to every margin in turn. Counts and targets
    must be positive. Each ``group_cols`` group is raked in a single task, so ``cells`` must be a
    table of strata, whose size does not depend on the number of people.
    """

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        counts = group[count_col].to_numpy(float)
        targets = group[target_col].to_numpy(float)
        margin_codes = [
            pd.factorize(group[name], use_na_sentinel=False)[0] for name in margin_cols
        ]
        weight = np.ones(len(group))
        for _ in range(n_iter):
            for codes in margin_codes:
                weight *= (
                    np.bincount(codes, targets) / np.bincount(codes, counts * weight)
                )[codes]
        return group.assign(weight=weight)

    schema = cells.withColumn("weight", lit(1.0)).schema
    return cells.groupBy(*group_cols).applyInPandas(fit_group, schema)
