"""Exact ranks and order statistics for groups of any size."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs
from counterweight.sources.scratch import stage_lookup_table, stage

# Maximum number of values per group that a single task may sort in memory.
MAX_GROUP_ROWS = 100_000

# The low bits of monotonically_increasing_id() hold the row number within a partition; the high bits, the partition id.
ROW_BITS = 33


def quantile_rank_expr(quantile: float, count_expr: str = "n") -> str:
    """Return SQL for the 1-based ascending rank of the first value at or above the interpolated quantile.

    At 95% this is rank 39 of 40 and 4751 of 5000, one higher than ``percentile_disc`` picks.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"quantile must be from 0 to 1, not {quantile}")
    return f"(bigint(ceil({quantile:.12f}BD * ({count_expr} - 1))) + 1)"


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the most frequent key."""
    return df.groupBy(*keys).count().selectExpr("coalesce(max(count), 0)").first()[0]


def add_sorted_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a global 0-based row index in the given order, without moving all rows to a single partition.

    Rows are range-partitioned, sorted and staged; each partition is then offset by the row count of those before it.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged = stage(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS row_address")
    )
    partition_id = f"int(shiftright(row_address, {ROW_BITS}))"
    local_index = f"(row_address & {2**ROW_BITS - 1})"
    partition_sizes = dict(staged.groupBy(*exprs(partition_id)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return staged.selectExpr(
        *df.columns,
        f"array({offsets_sql})[{partition_id}] + {local_index} AS {index_col}",
    )


def filter_ranges_containing(
    ranges: DataFrame, values: DataFrame, max_values: int
) -> DataFrame:
    """Keep the ranges, from ``low`` to ``high``, that contain a ``value``. Ranges must be distinct but may overlap.

    Any other columns of ``values`` act as join keys, and nulls never match. Both sides are unioned and sorted instead
    of joined. If ``max_values``, an upper bound on the value count, is too large for one task, the sort is distributed.
    """
    keys = [name for name in values.columns if name != "value"]
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in values.columns)
    points = values.filter(not_null).distinct()
    ranges = ranges.filter("low <= high")
    if max_values <= MAX_GROUP_ROWS:
        starts = ranges.selectExpr(*keys, "low AS value", "struct(*) AS given")
        next_value_expr = f"min(IF(given IS NULL, value, NULL)) OVER ({partition_by} ORDER BY value DESC) AS following"
        merged = starts.unionByName(points, allowMissingColumns=True).selectExpr(
            "given", next_value_expr
        )
        return merged.filter("following <= given.high").select("given.*")
    # On ties, a value sorts after lower bounds and before upper bounds, so both bounds are inclusive.
    endpoints = ranges.selectExpr(
        *keys, "struct(*) AS given", "stack(2, low, -1, high, 1) AS (value, side)"
    )
    events = endpoints.unionByName(
        points.selectExpr("*", "0 AS side"), allowMissingColumns=True
    )
    indexed = add_sorted_index(events, [*keys, "value", "side"], "place").filter(
        "side != 0"
    )
    running_counts = indexed.selectExpr(
        "given",
        f"place - row_number() OVER ({partition_by} ORDER BY place) AS n_before",
    )
    range_counts = running_counts.groupBy("given").agg(
        *exprs("max(n_before) - min(n_before) AS n_held")
    )
    return range_counts.filter("n_held > 0").select("given.*")


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    rank_specs: Mapping[str, tuple[str, str]],
    aggregates: Sequence[str] = (),
    max_group_size: int | None = None,
) -> DataFrame:
    """Return one row per key with its row count ``n``, the requested aggregates and the values at given ranks.

    Args:
        rank_specs: Maps each output name to a non-null double column and an ascending rank in terms of ``n``.
        aggregates: Additional aliased aggregate expressions.
        max_group_size: A known upper bound on the rows per key. If omitted, the groups are counted first.
    """
    keys = list(keys)
    aggregates = ["count(*) AS n", *aggregates]
    if (
        get_max_group_size(df, keys) if max_group_size is None else max_group_size
    ) <= MAX_GROUP_ROWS:
        return _order_statistics_by_group_sort(df, keys, rank_specs, aggregates)
    df = stage(df.selectExpr("*", "monotonically_increasing_id() AS tie_breaker"))
    hot_keys = stage_lookup_table(
        df.groupBy(*keys).count().filter(f"count > {MAX_GROUP_ROWS}")
    )
    return _order_statistics_by_group_sort(
        df.join(hot_keys, keys, "left_anti"), keys, rank_specs, aggregates
    ).unionByName(
        _order_statistics_by_range_sort(
            df.join(hot_keys, keys, "left_semi"), keys, rank_specs, aggregates
        )
    )


def _order_statistics_by_group_sort(
    df: DataFrame,
    keys: list[str],
    rank_specs: Mapping[str, tuple[str, str]],
    aggregates: list[str],
) -> DataFrame:
    columns = sorted({column for column, _ in rank_specs.values()})
    sorted_array_exprs = (
        f"sort_array(collect_list({column})) AS sorted_{column}" for column in columns
    )
    stat_exprs = (
        f"element_at(sorted_{column}, int({rank})) AS {name}"
        for name, (column, rank) in rank_specs.items()
    )
    grouped = df.groupBy(*keys).agg(*exprs(*aggregates, *sorted_array_exprs))
    return grouped.selectExpr("*", *stat_exprs).drop(
        *(f"sorted_{column}" for column in columns)
    )


def _order_statistics_by_range_sort(
    df: DataFrame,
    keys: list[str],
    rank_specs: Mapping[str, tuple[str, str]],
    aggregates: list[str],
) -> DataFrame:
    """Index the values of all groups and columns in one range sort, then look up each requested rank by index."""
    columns = sorted({column for column, _ in rank_specs.values()})
    values = df.selectExpr(
        *keys,
        f"posexplode(array({', '.join(columns)})) AS (measure, value)",
        "tie_breaker",
    )
    indexed = add_sorted_index(values, values.columns, "row_index")
    groups = indexed.groupBy(*keys).agg(
        *exprs("min(row_index) AS first_index", "count_if(measure = 0) AS n")
    )
    index_entries = (
        f"'{name}', first_index + {columns.index(column)} * n + {rank} - 1"
        for name, (column, rank) in rank_specs.items()
    )
    target_indices = stage_lookup_table(
        groups.selectExpr(
            f"explode(map({', '.join(index_entries)})) AS (pick, row_index)"
        )
    )
    stat_exprs = (
        f"max(value) FILTER (WHERE pick = '{name}') AS {name}" for name in rank_specs
    )
    order_stats = (
        indexed.join(target_indices, "row_index")
        .groupBy(*keys)
        .agg(*exprs(*stat_exprs))
    )
    return df.groupBy(*keys).agg(*exprs(*aggregates)).join(order_stats, keys)
