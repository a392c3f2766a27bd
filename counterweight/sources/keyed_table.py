"""A Parquet table with one row per key, where read and upsert costs scale with the data accessed.

Each write is range-partitioned by key and has a small manifest of the key range in each data file. A manifest defines
a *layer*, and each partition has at most two: a large base layer and a delta layer of recent changes. A key therefore
appears in at most two sorted runs of files, regardless of the table size or the number of earlier upserts. Compaction
merges layers by rewriting only the files with overlapping ranges.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from counterweight.functions.sql import exprs, safe_folder_name, literal
from counterweight.operators.ranking import filter_ranges_containing
from counterweight.operators.relational import get_latest_per_key
from counterweight.sources.files import escape_glob
from counterweight.sources.versions import Version, VersionLog

ROWS_PER_FILE = 2_000_000

_MAX_LAYERS = 2
_DEFAULT_PARTITION = "all"
# Compaction also rewrites files smaller than this fraction of ``ROWS_PER_FILE``.
_SMALL_FILE_RATIO = 1 / 100

# Maps each partition label to its layer folders, oldest first.
Layers = dict[str, list[str]]


class KeyedTable:
    """A merge-on-read table: each upsert writes only its own rows. If two writers conflict, one fails.

    Args:
        order: Columns used to deduplicate rows by key, keeping the highest value. Ties go to the later upsert.
        partition_by: A string key column to partition by. Each partition is read and compacted independently.
        cluster_by: The key column used for file pruning. Defaults to the first non-partition key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._versions = VersionLog(spark, path)
        self._root = self._versions.root
        self.keys = keys
        self._order = order
        self._partition_by = partition_by
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._cluster_by = cluster_by or next(
            name for name in keys if name != partition_by
        )
        self._range_type = self._schema[self._cluster_by].dataType.simpleString()
        self._part = (
            f"coalesce({safe_folder_name(partition_by)}, 'none')"
            if partition_by
            else literal(_DEFAULT_PARTITION)
        )

    def upsert(self, rows: DataFrame, keys_are_unique: bool = False) -> None:
        """Upsert rows into the table. Set ``keys_are_unique`` to skip deduplication and save a shuffle."""
        base = self._versions.latest()
        rows = rows.select(*self._schema.names)
        deduplicated = (
            rows
            if keys_are_unique
            else get_latest_per_key(rows, self.keys, self._order)
        )
        folder = base.next_folder()
        self._write(
            deduplicated.selectExpr("*", f"{base.number + 1} AS version"), folder
        )
        self._add_layer(base, folder)

    def upsert_in_ranges(
        self, rows: DataFrame, partition: str | None = None
    ) -> DataFrame:
        """Upsert rows with unique keys without shuffling or sorting, and return them read back from storage.

        In a partitioned table, all rows must belong to ``partition``. Lookups are always correct, but file pruning
        is only effective if the input is already range-partitioned by the clustering column.
        """
        base = self._versions.latest()
        part = _DEFAULT_PARTITION
        if self._partition_by:
            value = "string(NULL)" if partition is None else literal(partition)
            part = (
                self._spark.sql(f"SELECT {value} AS {self._partition_by}")
                .selectExpr(self._part)
                .first()[0]
            )
            rows = rows.filter(
                f"assert_true({self._partition_by} <=> {value}, 'A row is of another partition') IS NULL"
            )
        folder = base.next_folder()
        writer = (
            rows.select(*self._schema.names)
            .selectExpr("*", f"{base.number + 1} AS version")
            .write
        )
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            f"{self._root.path}/{folder}/rows/part={part}"
        )
        self._list_files(folder)
        self._add_layer(base, folder)
        return self._load([f"{folder}/rows/part={part}"], self._schema)

    def compact(self) -> int:
        """Compact every two-layer partition so reads need no merge. Return the number of partitions compacted."""
        base = self._versions.latest()
        to_compact = {
            part: folders
            for part, folders in (base.content or {}).items()
            if len(folders) > 1
        }
        if to_compact:
            self._versions.commit(base, self._fold(base, base.content, to_compact))
        return len(to_compact)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``matching`` is given, filter rows and prune files by its key columns."""
        layers, join_keys = self._versions.latest().content or {}, (
            () if matching is None else matching.columns
        )
        n_keys, parts, *bounds = (
            self._extent(matching) if join_keys else (0, None, None, None)
        )
        lower, upper = (
            f"CAST({'NULL' if bound is None else literal(bound)} AS {self._range_type})"
            for bound in bounds
        )
        layers = (
            layers
            if parts is None
            else {part: layers[part] for part in parts if part in layers}
        )
        files = self._files(layers)
        if self._cluster_by in join_keys:
            files = files.filter(f"low <= {upper} AND high >= {lower}")
            files = files if lower == upper else self._holding(files, matching, n_keys)

        def scan_matching(file_names: list[str]) -> DataFrame:
            rows = self._scan(file_names)
            if self._cluster_by in join_keys:
                # Files are sorted, so these bounds also enable Parquet page skipping.
                rows = rows.filter(
                    f"{self._cluster_by} >= {lower} AND {self._cluster_by} <= {upper}"
                )
            return (
                rows.join(matching, join_keys, "left_semi").select(rows.columns)
                if join_keys
                else rows
            )

        if all(len(folders) == 1 for folders in layers.values()):
            return scan_matching(_collect_file_names(files)).drop("version")
        file_flags = (
            _flag_overlapping_files(files).select("file", "is_shared").collect()
        )
        disjoint, overlapping = (
            scan_matching([name for name, flag in file_flags if flag == overlaps])
            for overlaps in (False, True)
        )
        return disjoint.union(self._merged(overlapping)).drop("version")

    def read_key(self, literals: Mapping[str, str]) -> DataFrame:
        """Read the current rows whose key columns equal the given SQL literals."""
        key = ", ".join(f"{value} AS {name}" for name, value in literals.items())
        return self.read(self._spark.sql(f"SELECT {key}"))

    def stored_rows(self) -> DataFrame:
        """Return all rows in the current files, including superseded ones."""
        return self._scan(
            _collect_file_names(self._files(self._versions.latest().content or {}))
        ).drop("version")

    def _extent(self, matching: DataFrame) -> tuple:
        """Return the lookup keys' count, partitions, and min and max clustering value (None if the column is absent).

        The min and max are returned as strings, which unlike Python datetimes do not depend on the local time zone.
        """
        required_columns = (self._partition_by, self._cluster_by, self._cluster_by)
        agg_exprs = (
            f"collect_set({self._part})",
            *(f"string({func}({self._cluster_by}))" for func in ("min", "max")),
        )
        stats = (
            agg if column in matching.columns else "max(NULL)"
            for column, agg in zip(required_columns, agg_exprs)
        )
        return matching.selectExpr("count(*)", *stats).first()

    def _files(self, layers: Layers) -> DataFrame:
        """Read the manifests of ``layers``: one row per data file, with its ``low`` and ``high`` bounds."""
        dtype = self._range_type
        schema = f"part STRING, layer STRING, file STRING, low {dtype}, high {dtype}, n_rows BIGINT, has_null BOOLEAN"
        return self._load(
            [f"{folder}/files/of={part}" for part in layers for folder in layers[part]],
            schema,
        )

    def _holding(self, files: DataFrame, matching: DataFrame, n_keys: int) -> DataFrame:
        """Return the files whose range contains a clustering value from ``matching``."""
        part_exprs = (
            [f"{self._part} AS part"] if self._partition_by in matching.columns else []
        )
        return filter_ranges_containing(
            files,
            matching.selectExpr(*part_exprs, f"{self._cluster_by} AS value"),
            n_keys,
        )

    def _scan(self, file_names: list[str]) -> DataFrame:
        return self._load(
            file_names, StructType(list(self._schema)).add("version", "integer")
        )

    def _load(self, paths: list[str], schema: StructType | str) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *(escape_glob(f"{self._root.path}/{path}") for path in paths)
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self.keys, (*self._order, "version"))

    def _add_layer(self, base: Version, folder: str) -> None:
        """Commit a written folder as the latest layer of every partition it contains."""
        layers = base.content or {}
        parts = [
            name.removeprefix("of=")
            for name in self._root.child(f"{folder}/files").glob("of=*")
        ]
        if parts:
            layers = layers | {part: [*layers.get(part, []), folder] for part in parts}
            self._versions.commit(base, self._fold(base, layers, self._due(layers)))

    def _due(self, layers: Layers) -> Layers:
        """Select the layers to compact in partitions that exceed the layer limit.

        Only the delta layers are compacted until the cumulative cost of doing so reaches that of one full rewrite.
        """
        over_limit = {
            part: folders
            for part, folders in layers.items()
            if len(folders) > _MAX_LAYERS
        }
        if not over_limit:
            return {}
        row_counts = (
            self._files(over_limit).groupBy("part", "layer").sum("n_rows").collect()
        )
        layer_sizes = {(part, layer): n_rows for part, layer, n_rows in row_counts}
        to_compact = {}
        for part, folders in over_limit.items():
            base_size, delta_size, new_size = (
                layer_sizes[part, folder] for folder in folders
            )
            to_compact[part] = (
                folders
                if (delta_size + new_size) ** 2 >= 2 * base_size * new_size
                else folders[1:]
            )
        return to_compact

    def _fold(self, base: Version, layers: Layers, to_compact: Layers) -> Layers:
        """Compact each partition's ``to_compact`` layers into one. They must be its most recent layers."""
        if not to_compact:
            return layers
        files = _flag_overlapping_files(self._files(to_compact))
        folder = base.next_folder()
        needs_rewrite = f"is_shared OR n_rows < {_SMALL_FILE_RATIO * ROWS_PER_FILE}"
        retained_files = files.filter(f"NOT ({needs_rewrite})").drop(
            "layer", "is_shared"
        )
        self._write(
            self._merged(self._scan(_collect_file_names(files.filter(needs_rewrite)))),
            folder,
            retained_files,
        )
        return layers | {
            part: [*layers[part][: -len(folders)], folder]
            for part, folders in to_compact.items()
        }

    def _write(
        self, rows: DataFrame, folder: str, retained_files: DataFrame | None = None
    ) -> None:
        """Write the rows, plus a manifest per partition listing the new files and any ``retained_files``."""
        path = f"{self._root.path}/{folder}"
        column = self._cluster_by
        sort_keys = list(
            dict.fromkeys(
                (
                    "part",
                    column,
                    *(name for name in self.keys if name != self._partition_by),
                )
            )
        )
        with_partition = rows.selectExpr("*", f"{self._part} AS part")
        writer = (
            with_partition.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .write
        )
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            f"{path}/rows", partitionBy="part"
        )
        self._list_files(folder, retained_files)

    def _list_files(self, folder: str, retained_files: DataFrame | None = None) -> None:
        path = f"{self._root.path}/{folder}"
        column = self._cluster_by
        stats = (
            f"min({column}) AS low",
            f"max({column}) AS high",
            f"any({column} IS NULL) AS has_null",
        )
        files = (
            self._load(
                [f"{folder}/rows"], StructType(list(self._schema)).add("part", "string")
            )
            .groupBy("part", *exprs("_metadata.file_name AS name"))
            .agg(*exprs(*stats, "count(*) AS n_rows"))
            .selectExpr(
                "* EXCEPT (name)",
                f"concat('{folder}/rows/part=', part, '/', name) AS file",
            )
        )
        all_files = (
            files if retained_files is None else files.unionByName(retained_files)
        ).repartition("part")
        manifest = all_files.selectExpr(
            "*", f"{literal(folder)} AS layer", "part AS of"
        )
        manifest.write.parquet(f"{path}/files", partitionBy="of")


def _flag_overlapping_files(files: DataFrame) -> DataFrame:
    """Add ``is_shared``, which is true if another layer may contain any of the file's keys."""
    asc_window, desc_window = (
        f"OVER (PARTITION BY part ORDER BY low {direction})"
        for direction in ("ASC", "DESC")
    )
    overlap_conditions = (
        f"rank != {n} AND (max(IF(rank = {n}, high, NULL)) {asc_window} >= low"
        f" OR min(IF(rank = {n}, low, NULL)) {desc_window} <= high)"
        for n in range(1, _MAX_LAYERS + 2)
    )
    ranked = files.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY part ORDER BY layer) AS rank"
    )
    return ranked.selectExpr(
        *files.columns,
        f"(has_null OR {' OR '.join(overlap_conditions)}) IS TRUE AS is_shared",
    )


def _collect_file_names(files: DataFrame) -> list[str]:
    return [row.file for row in files.select("file").collect()]
