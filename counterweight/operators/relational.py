"""General-purpose DataFrame operators that handle key skew."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs
from counterweight.session import parallelism
from counterweight.sources.scratch import fits_broadcast, stage

# Keys with at most this many rows are never salted.
ROWS_PER_SALT = 10_000
# A task can sort or aggregate this many narrow rows without spilling.
ROWS_PER_TASK = 1_000_000

_MAX_HOT_KEYS = 20_000


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key. Rows are deduplicated map-side before the shuffle."""
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest = rows.groupBy(*keys).agg(
        *exprs(f"max(struct({', '.join((*order_by, *value_cols))})) AS latest")
    )
    return latest.selectExpr(
        *(name if name in keys else f"latest.{name} AS {name}" for name in rows.columns)
    )


def computed_once(rows: DataFrame, *columns: str, where: str = "true") -> DataFrame:
    """Block predicate pushdown so that ``where`` and later filters don't recompute expensive ``columns``.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per reference.
    It can't push past a generator, so the columns are passed through one, which moves them to the end of the schema.
    """
    columns_sql = ", ".join(columns)
    return rows.selectExpr(
        f"* EXCEPT ({columns_sql})",
        f"inline(IF({where}, array(struct({columns_sql})), NULL))",
    )


def spread(rows: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Hash-partition rows across the cluster before work that is expensive relative to their size.

    Adaptive execution sizes partitions by bytes, and would coalesce these into a few long tasks. Pass ``n_rows``, the
    estimated number of rows that work must hold, to scale the partition count rather than the partition size.
    """
    return rows.repartition(
        max(parallelism(rows.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)), *keys
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on salted keys to split each key across many tasks. Intended for outputs much larger than ``rows``.

    ``lookup`` is replicated only to the salts that a key actually uses, so small keys add no overhead.
    """
    salted = rows.selectExpr(
        "*", f"pmod(xxhash64({salt_by}), {parallelism(rows.sparkSession)}) AS salt"
    )
    replicated_lookup = (
        salted.select(*keys, "salt").distinct().join(lookup.hint("merge"), list(keys))
    )
    join_keys = [*keys, "salt"]
    return (
        spread(salted, *join_keys)
        .join(spread(replicated_lookup, *join_keys).hint("merge"), join_keys, how)
        .drop("salt")
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    staged_lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join skewed rows to a staged table, using a broadcast join if it is small enough and a salted join otherwise."""
    if fits_broadcast(staged_lookup):
        return rows.join(staged_lookup.hint("broadcast"), list(keys), how)
    return salted_join(rows, staged_lookup, keys, salt_by, how)


def proportional_salted_join(
    rows: DataFrame, totals: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a staged table with one row per short key, where ``key_rows`` estimates that key's row count.

    Only hot keys are salted, in proportion to their row counts. A hot key has more than ``1 / _MAX_HOT_KEYS`` of all
    rows, which bounds the size of the broadcast hot-key list. The counts affect partitioning but not the result.
    """
    n_rows, max_key_rows = totals.selectExpr(
        "coalesce(sum(key_rows), 0)", "coalesce(max(key_rows), 0)"
    ).first()
    salt_size = max(ROWS_PER_SALT, n_rows // _MAX_HOT_KEYS)
    lookup = totals.drop("key_rows")
    if max_key_rows <= salt_size:
        return rows.join(lookup, key, how)
    hot_keys = (
        totals.filter(f"key_rows > {salt_size}")
        .selectExpr(key, f"ceil(key_rows / {salt_size}) AS n_salts")
        .hint("broadcast")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys, key, "left")
            .fillna({"n_salts": 1})
            .selectExpr("* EXCEPT (n_salts)", f"{salt_expr} AS salt")
        )

    # Without staging, this side's size estimate is the product of its inputs', so even a tiny one would force a shuffle.
    replicated_lookup = stage(add_salt(lookup, "explode(sequence(0, n_salts - 1))"))
    return (
        add_salt(rows, f"pmod(xxhash64({salt_by}), n_salts)")
        .join(replicated_lookup, [key, "salt"], how)
        .drop("salt")
    )


def compute_content_digests(tables: Sequence[DataFrame]) -> list[str]:
    """Return a content checksum for each table, independent of row order and partitioning."""
    row_hash = "CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38)) AS row_hash"
    hashes = reduce(
        DataFrame.union,
        (
            table.selectExpr(f"{i} AS source", row_hash)
            for i, table in enumerate(tables)
        ),
    )
    checksums = dict(hashes.groupBy("source").sum("row_hash").collect())
    return [str(checksums.get(i)) for i in range(len(tables))]


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key whose ``since`` is at or before ``at``.

    Unmatched rows get nulls. Both sides are unioned and sorted once, which avoids the fan-out of a range join.
    """
    history_cols = [name for name in history.columns if name not in keys]
    merged = rows.selectExpr(
        *keys, f"{at} AS moment", "struct(*) AS asked"
    ).unionByName(
        history.selectExpr(
            *keys, f"{since} AS moment", f"struct({', '.join(history_cols)}) AS known"
        ),
        allowMissingColumns=True,
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY moment, asked IS NOT NULL ROWS UNBOUNDED PRECEDING"
    matched = merged.selectExpr("asked", f"last(known, true) OVER ({window}) AS known")
    return matched.filter("asked IS NOT NULL").selectExpr("asked.*", "known.*")
