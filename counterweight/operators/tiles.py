"""Distribute the cross product of grid steps and paths across the cluster in tiles of bounded size.

Netting sets are hash-bucketed into lanes and paths are split into blocks; a tile is one (lane, block) pair. A task
receives the draws for a run of consecutive blocks once, followed by the step rows of each of its lanes, also once.
It iterates over the blocks for each lane, and a vectorized function evaluates every tile into matrices of
shape (steps, paths). Individual cells are never shuffled.

Results are returned as *slices*: one row per netting set, step and block, with an array over the
block's paths for each measure.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from counterweight.operators.draws import (
    PATHS_PER_BLOCK,
    Paths,
    build_draw_matrix,
    generate_seeded_normals,
)
from counterweight.operators.relational import spread
from counterweight.session import parallelism

# Small enough for a tile's matrices to stay in CPU cache, large enough to amortize per-call overhead.
CELLS_PER_TILE = 250_000
# Maximum draws a task holds in memory. Above this, paths are split across tasks and each gets a copy of the lane.
DRAWS_PER_TASK = 2**24
# Approximate cap on steps per task, so that their rows are sorted in memory regardless of portfolio size.
STEPS_PER_TASK = 100_000

# Approximate memory footprint of a step row, in cells. This matters when there are few paths.
_CELLS_PER_STEP_ROW = 32
_TASKS_PER_CORE = 4
# Maximum copies of a path exploded from a single row when draw replication is distributed across tasks.
_MAX_COPIES_PER_PASS = 256
# Sentinel lane for draws, or block for step rows: the row applies to all lanes or blocks in the task.
_ALL_SENTINEL = -1


class RowSequences:
    """Sequences of consecutive rows, such as the steps of each netting set, for vectorized iteration."""

    def __init__(self, starts: np.ndarray, n_rows: int) -> None:
        self.starts = starts
        self.lengths = np.diff(starts, append=n_rows)
        self.longest_first = np.argsort(-self.lengths, kind="stable")

    def side_by_side(self) -> tuple[np.ndarray, list[int]]:
        """Return row indices interleaved by position, longest sequence first, and each position's end offset."""
        starts = self.starts[self.longest_first]
        lengths = self.lengths[self.longest_first]
        positions = np.arange(lengths.max(initial=0))
        n_active = np.searchsorted(-lengths, -positions)
        ends = np.cumsum(n_active)
        sequence_idx = np.arange(n_active.sum()) - np.repeat(ends - n_active, n_active)
        return starts[sequence_idx] + np.repeat(positions, n_active), ends.tolist()

    def accumulate(
        self, values: np.ndarray, decay: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute cumulative sums of ``values`` per sequence in place, scaling the previous sum by ``decay``."""
        rows, ends = self.side_by_side()
        sums = values[rows]
        decay = None if decay is None else decay[rows]
        current = sums
        for start, end in pairwise(ends):
            previous = current[: end - start]
            current = sums[start:end]
            current += previous if decay is None else previous * decay[start:end]
        values[rows] = sums
        return values

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per sequence to one value per row."""
        return np.repeat(values, self.lengths, axis=0)


Columns = dict[str, np.ndarray]


def pack_numbers(rows: DataFrame, names: Sequence[str]) -> str:
    """Build a SQL expression that packs numeric columns into one array of doubles.

    This is the cheapest format to convert to NumPy. The last column may itself be an array.
    """
    if isinstance(rows.schema[names[-1]].dataType, ArrayType):
        return f"concat(array({', '.join(f'double({name})' for name in names[:-1])}), {names[-1]})"
    return f"array({', '.join(f'double({name})' for name in names)})"


def unpack_numbers(packed: pa.ListArray, names: Sequence[str]) -> Columns:
    """Unpack a ``pack_numbers`` column into one matrix per name, with a row per input element."""
    matrix = (
        packed.flatten()
        .to_numpy()
        .reshape(len(packed), -1 if len(packed) else len(names))
    )
    return dict(zip(names, np.split(matrix, range(1, len(names)), axis=1)))


class Lane:
    """Step and detail rows for a bucket of netting sets, sorted by set and date and unpacked once for all paths."""

    def __init__(
        self,
        rows: pa.Table,
        keys: Sequence[str],
        layouts: Mapping[str, list[str]],
        by_day: Columns,
    ) -> None:
        order = pc.sort_indices(
            rows, [(name, "ascending") for name in (*keys, "day", "source")]
        )
        sorted_keys = rows.select([*keys, "day", "source"]).take(order)
        self._numbers = rows["numbers"].combine_chunks()
        self._order = order.to_numpy()
        self._layouts = layouts
        self._source = sorted_keys["source"].to_numpy()
        self._unpacked = {}
        is_step = self._source == 0
        latest_step = np.maximum.accumulate(
            np.where(is_step, np.arange(len(is_step)), 0)
        )
        self._step_row = np.cumsum(is_step) - 1
        self._on_grid = self._step_row >= 0
        for name in (*keys, "day"):
            self._on_grid &= pc.equal(
                sorted_keys[name], sorted_keys[name].take(latest_step)
            ).to_numpy()
        self.steps = self.details("steps")[1]
        self.steps |= {
            name: values[self.steps["day"].astype(int)]
            for name, values in by_day.items()
        }
        self.keys = sorted_keys.select(keys).filter(is_step)
        self.sets = RowSequences(
            np.flatnonzero(self.steps["step"] == 0), self.keys.num_rows
        )

    def details(self, table: str) -> tuple[np.ndarray, Columns]:
        """Return the matrix row indices and columns of the rows in a detail table that match a grid step."""
        if table not in self._unpacked:
            mask = self._on_grid & (self._source == list(self._layouts).index(table))
            columns = unpack_numbers(
                self._numbers.take(self._order[mask]), self._layouts[table]
            )
            self._unpacked[table] = self._step_row[mask], columns
        return self._unpacked[table]

    def add_details(
        self, table: str, derive: Callable[["Lane"], tuple[np.ndarray, Columns]]
    ) -> None:
        """Derive a detail table from the existing ones and cache it for all paths."""
        if table not in self._unpacked:
            self._unpacked[table] = derive(self)


class PathBlock:
    """Consecutive paths, unpacked once for all lanes. With a ``key``, scenario data is supplied per netting set."""

    def __init__(
        self, rows: pa.Table, n_draws: int, seed: int | None, key: str | None
    ) -> None:
        self.rows = rows.sort_by(
            [(name, "ascending") for name in (key, "path_no") if name]
        )
        self.rows = _merge_path_pieces(self.rows, key) if key else self.rows
        self.paths = self.rows.select(["path_id", "path_no"]).slice(
            0, pc.count_distinct(rows["path_no"]).as_py()
        )
        self.key = key
        self._n_draws = n_draws
        self._seed = seed
        self._matrices = {}

    def draws(self, n_draws: int, column: str = "draws") -> np.ndarray:
        """Return all paths' draws, one row per position up to ``n_draws``. Row 0 and missing draws are zero."""
        if column in self.rows.column_names:
            self._matrices[column], self.rows = build_draw_matrix(
                self.rows[column]
            ), self.rows.drop_columns(column)
        elif column not in self._matrices:
            self._matrices[column] = build_draw_matrix(
                generate_seeded_normals(
                    self.paths["path_id"], self._n_draws, self._seed
                )
            )
        matrix = self._matrices[column][:n_draws]
        return np.pad(matrix, [(1, n_draws - len(matrix)), (0, 0)])


class Tile:
    """A (lane, block) pair. Its matrices have one row per step and one column per path."""

    def __init__(self, lane: Lane, block: PathBlock) -> None:
        self.keys = lane.keys
        self.sets = lane.sets
        self.steps = lane.steps
        self.details = lane.details
        self.paths = block.paths
        self.draws = block.draws
        self.is_supplied = bool(block.key)
        self._block = block
        self.shape = (lane.keys.num_rows, block.paths.num_rows)
        self.add_details = lane.add_details

    def supplied(self, column: str) -> np.ndarray:
        """Return a supplied scenario column, stored as one list per netting set and path, as a matrix."""
        key = self._block.key
        rows = self._block.rows
        n_paths = self.shape[1]
        lists = rows[column].combine_chunks()
        set_idx = pc.index_in(
            self.keys[key], value_set=rows[key].combine_chunks()[::n_paths]
        ).to_numpy()
        starts = lists.offsets.to_numpy()[:-1].reshape(-1, n_paths)
        return lists.values.to_numpy()[starts[set_idx] + self.steps["step"].astype(int)]


Measure = Callable[[Tile], Mapping[str, np.ndarray]]


class Tiling:
    """Step rows, detail rows and draws, partitioned and sorted as ``inputs`` for the tasks that build tiles.

    All columns other than ``keys`` must be numeric and non-null.

    Args:
        steps: One row per netting set and step, with ``step``, ``day`` (days from the as-of date) and ``is_wanted``.
        n_steps: Approximate row count of ``steps``.
        details: Additional tables used by the measure, each with a ``day`` column.
        labels: Aliased expressions over ``day`` to add to every slice.
        places: Each set's ``first_row`` offset within ``n_steps``. If given, sets are range-partitioned into lanes
            and tasks instead of hash-partitioned, so the results are range-partitioned too.
        n_slots: Number of trades tracked separately per set, each with its own detail rows.
        by_day: Additional step columns shared by all sets, as arrays indexed by ``day``. These are not shuffled.
    """

    def __init__(
        self,
        steps: DataFrame,
        n_steps: int,
        keys: Sequence[str],
        paths: Paths,
        details: Mapping[str, DataFrame],
        labels: Sequence[str] = (),
        places: DataFrame | None = None,
        n_slots: int = 1,
        by_day: Columns | None = None,
    ) -> None:
        self._key_fields = [steps.schema[name] for name in keys]
        self._labels = labels
        self._by_day = by_day or {}
        tables = {"steps": steps, **details}
        self._layouts = {
            name: [
                column
                for column in table.columns
                if column not in keys and (column != "day" or table is steps)
            ]
            for name, table in tables.items()
        }
        packed = (
            table.selectExpr(
                *keys,
                "day",
                f"{source} AS source",
                f"{pack_numbers(table, names)} AS numbers",
            )
            for source, (table, names) in enumerate(
                zip(tables.values(), self._layouts.values())
            )
        )
        n_lanes, run_length, n_groups = _plan_partitions(
            n_steps, paths, parallelism(steps.sparkSession)
        )
        n_groups = max(n_groups, min(n_lanes, n_steps * n_slots // STEPS_PER_TASK))
        self._paths = paths
        self.paths_per_task = run_length * PATHS_PER_BLOCK
        n_runs = math.ceil(paths.n_blocks / run_length)

        def assign_lanes(table: DataFrame) -> DataFrame:
            if places is None:
                return table.selectExpr(
                    "*", f"pmod(xxhash64({', '.join(keys)}), {n_lanes}) AS lane"
                )
            lane_expr = f"first_row * {n_lanes} div {max(n_steps, 1)} AS lane"
            return table.join(places, list(keys)).selectExpr(*table.columns, lane_expr)

        group_expr = f"lane * {n_groups} div {n_lanes} AS lane_group"
        run_expr = f"explode(sequence(0, {n_runs - 1})) AS run"
        rows = assign_lanes(reduce(DataFrame.union, packed)).selectExpr(
            "*", f"{_ALL_SENTINEL} AS block", run_expr
        )
        draws = paths.table if paths.seed is None else paths.table.drop("draws")
        draws = draws.selectExpr(
            "*",
            f"path_no div {PATHS_PER_BLOCK} block",
            f"path_no div {self.paths_per_task} run",
        )
        if paths.key:
            draws = assign_lanes(draws).selectExpr("*", group_expr)
        elif n_slots > 1:
            draws = _replicate_draws(draws, paths, n_groups).selectExpr(
                "*", f"{_ALL_SENTINEL} AS lane"
            )
        else:
            draws = draws.selectExpr(
                "*",
                f"{_ALL_SENTINEL} AS lane",
                f"explode(sequence(0, {n_groups - 1})) AS lane_group",
            )
        inputs = _fill_null_arrays(
            rows.selectExpr("*", group_expr).unionByName(
                draws, allowMissingColumns=True
            )
        )
        task_inputs = inputs.selectExpr(
            "* EXCEPT (run, lane_group)", f"int(run * {n_groups} + lane_group) AS task"
        )
        self.inputs = task_inputs.repartitionById(
            n_runs * n_groups, "task"
        ).sortWithinPartitions("task", "lane", "block")

    def by_step(
        self, measure: Measure, arrays: Sequence[str] = (), scalars: Sequence[str] = ()
    ) -> DataFrame:
        """Apply ``measure`` to every tile and return slices for the steps flagged ``is_wanted``.

        Args:
            arrays: Names of the measure's matrix outputs to return. A ``path_id`` array is included with them.
            scalars: Names of its outputs with one value per step, such as sums over the block's paths.
        """
        fields = [StructField(name, IntegerType()) for name in ("step", "day")]
        fields += [StructField(name, DoubleType()) for name in scalars]
        fields += [StructField(name, ArrayType(DoubleType())) for name in arrays]
        fields += [StructField("path_id", ArrayType(LongType()))] if arrays else []

        def build_slices(tile: Tile) -> list[pa.Array]:
            results = measure(tile)
            is_wanted = tile.steps["is_wanted"].ravel() > 0
            rows = slice(None) if is_wanted.all() else is_wanted
            count = is_wanted.sum()
            matrices = [results[name][rows] for name in arrays]
            matrices += (
                [np.tile(tile.paths["path_id"].to_numpy(), count)] if arrays else []
            )
            return [
                *tile.keys.filter(is_wanted).columns,
                *(
                    pa.array(tile.steps[name][rows].ravel().astype(np.int32))
                    for name in ("step", "day")
                ),
                *(pa.array(results[name][rows].ravel()) for name in scalars),
                *(
                    to_list_array(matrix.ravel(), np.full(count, tile.shape[1]))
                    for matrix in matrices
                ),
            ]

        keys = [field.name for field in self._key_fields]
        measures = [field.name for field in fields[2:]]
        rows = self.by_lane(lambda tiles: map(build_slices, tiles), StructType(fields))
        return rows.selectExpr(*keys, "step", *self._labels, *measures)

    def by_path(
        self, measure: Measure, arrays: Sequence[str], render: Callable[..., pa.Array]
    ) -> DataFrame:
        """Apply ``measure`` and return one row per netting set and ``path_no``, with ``n_steps`` and ``text``.

        ``render`` formats the text from one list per path for each of ``arrays``. Each group of ``paths_per_task``
        consecutive paths of a set is produced by a single task.
        """

        def build_path_rows(tile: Tile) -> list[pa.Array]:
            results = measure(tile)
            sets = tile.sets
            n_paths = tile.shape[1]
            transposed = (
                np.concatenate(
                    [
                        part.T.ravel()
                        for part in np.split(results[name], sets.starts[1:])
                    ]
                )
                for name in arrays
            )
            return [
                *tile.keys.take(np.repeat(sets.starts, n_paths)).columns,
                pa.array(np.tile(tile.paths["path_no"].to_numpy(), len(sets.starts))),
                pa.array(np.repeat(sets.lengths, n_paths)),
                render(
                    *(
                        to_list_array(values, np.repeat(sets.lengths, n_paths))
                        for values in transposed
                    )
                ),
            ]

        fields = [StructField(name, LongType()) for name in ("path_no", "n_steps")]
        return self.by_lane(
            lambda tiles: map(build_path_rows, tiles),
            StructType(fields).add("text", StringType()),
        )

    def by_lane(
        self,
        process_tiles: Callable[[Iterator[Tile]], Iterable[list[pa.Array]]],
        fields: StructType,
    ) -> DataFrame:
        """Apply ``process_tiles`` to each lane's tiles within a task. It must yield the key columns, then ``fields``.

        This allows map-side aggregation over the task's ``paths_per_task`` paths.
        """
        keys = [field.name for field in self._key_fields]
        layouts = self._layouts
        by_day = self._by_day
        block_args = (self._paths.n_draws, self._paths.seed, self._paths.key)
        schema = StructType([*self._key_fields, *fields]).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def evaluate_tiles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shared_blocks: list[PathBlock] = []
            for (_, lane_no), row_groups in groupby(
                _iter_row_groups(batches), lambda group: group[0][:2]
            ):
                tables = (table for _, table in row_groups)
                blocks = (PathBlock(table, *block_args) for table in tables)
                if lane_no == _ALL_SENTINEL:
                    shared_blocks = list(blocks)
                elif pc.min((rows := next(tables))["source"]).as_py() == 0:
                    lane = Lane(rows, keys, layouts, by_day)
                    for columns in process_tiles(
                        Tile(lane, block) for block in shared_blocks or blocks
                    ):
                        yield from pa.Table.from_arrays(
                            columns, schema=arrow_schema
                        ).to_batches()

        return self.inputs.mapInArrow(evaluate_tiles, schema)


def explode_paths(slices: DataFrame) -> DataFrame:
    """Explode slices into one row per netting set, step and path."""
    arrays = {
        field.name for field in slices.schema if isinstance(field.dataType, ArrayType)
    }
    return slices.selectExpr(
        "*", "posexplode_outer(path_id) AS (in_block, unused)"
    ).selectExpr(
        *(
            f"get({name}, in_block) AS {name}" if name in arrays else name
            for name in slices.columns
        )
    )


def _plan_partitions(n_steps: int, paths: Paths, cores: int) -> tuple[int, int, int]:
    """Return the number of lanes, the run length (blocks per task, a power of two) and the number of lane groups.

    Step rows are replicated for every run, so runs are as long as memory limits and core utilization allow.
    """
    cells_per_step = max(min(paths.count, PATHS_PER_BLOCK), _CELLS_PER_STEP_ROW)
    n_lanes = math.ceil(
        max(n_steps * cells_per_step / CELLS_PER_TILE, cores / paths.n_blocks)
    )
    max_blocks = DRAWS_PER_TASK / (PATHS_PER_BLOCK * max(paths.n_draws, 1))
    run_length = 2 ** int(
        math.log2(
            max(
                min(
                    n_lanes * paths.n_blocks / (2 * cores),
                    2 * paths.n_blocks - 1,
                    max_blocks,
                ),
                1,
            )
        )
    )
    n_groups = max(
        _TASKS_PER_CORE * cores / math.ceil(paths.n_blocks / run_length),
        n_steps / STEPS_PER_TASK,
    )
    return n_lanes, run_length, min(n_lanes, math.ceil(n_groups))


def _replicate_draws(draws: DataFrame, paths: Paths, n_groups: int) -> DataFrame:
    """Replicate each path to every ``lane_group`` in two stages, since slots can produce many groups.

    A task buffers all its copies until the shuffle, so the few tasks that read the draws cannot create them all.
    """
    batches = draws.selectExpr(
        "*",
        f"explode(sequence(0, {n_groups - 1}, {_MAX_COPIES_PER_PASS})) AS first_group",
    )
    batches = spread(
        batches, "path_no", "first_group", n_rows=n_groups * paths.count * paths.n_draws
    )
    last_group = f"least(first_group + {_MAX_COPIES_PER_PASS}, {n_groups}) - 1"
    return batches.selectExpr(
        "* EXCEPT (first_group)",
        f"explode(sequence(first_group, {last_group})) AS lane_group",
    )


def _fill_null_arrays(rows: DataFrame) -> DataFrame:
    """Replace null arrays with empty ones. Spark's Arrow conversion takes quadratic time on consecutive null arrays."""
    arrays = {
        field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
    }
    filled = (
        f"coalesce({name}, array()) AS {name}" if name in arrays else name
        for name in rows.columns
    )
    return rows.selectExpr(*filled)


def _merge_path_pieces(chunks: pa.Table, key: str) -> pa.Table:
    """Merge supplied chunks, presorted by set and path, into one row per set and path with lists in ``step`` order."""
    set_ids = chunks[key].to_numpy()
    path_nos = chunks["path_no"].to_numpy()
    is_first = np.append(
        True, (set_ids[1:] != set_ids[:-1]) | (path_nos[1:] != path_nos[:-1])
    )
    sizes = pc.list_value_length(chunks["step"]).to_numpy()
    steps = pc.list_flatten(chunks["step"]).to_numpy()
    lengths = np.add.reduceat(sizes, np.flatnonzero(is_first))
    target_idx = np.repeat(np.cumsum(lengths) - lengths, lengths) + steps
    rows = chunks.select([key, "path_id", "path_no"]).filter(is_first)
    for field in chunks.schema:
        if pa.types.is_list(field.type) and field.name not in ("step", "numbers"):
            values = np.empty(len(target_idx))
            values[target_idx] = pc.list_flatten(chunks[field.name]).to_numpy()
            rows = rows.append_column(field.name, to_list_array(values, lengths))
    return rows


def _iter_row_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int, int], pa.Table]]:
    """Yield rows grouped by (task, lane, block). The batches must already be sorted by that key."""

    def split_batches() -> Iterator[tuple[tuple[int, int, int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            group_keys = np.column_stack(
                [batch[name].to_numpy() for name in ("task", "lane", "block")]
            )
            boundaries = np.flatnonzero(np.diff(group_keys, axis=0).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(group_keys[start]), batch.slice(start, end - start)

    for group_key, chunks in groupby(split_batches(), lambda chunk: chunk[0]):
        yield group_key, pa.Table.from_batches(batch for _, batch in chunks)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive Arrow lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
