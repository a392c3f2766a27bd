"""Job outputs: snapshot tables, keyed tables and grouped files. Readers never see a partial write."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from counterweight.functions.sql import array_of, literal
from counterweight.session import run_concurrently
from counterweight.sources.keyed_table import KeyedTable
from counterweight.sources.scratch import stage_lookup_table, create_scratch_folder
from counterweight.sources.versions import Version, VersionLog

# Unlike Snappy, zstd also compresses double columns effectively.
TABLE_CODEC = "zstd"


class GroupedOutput:
    """Files in any format that are written and replaced one whole group at a time.

    The latest version has an index mapping each group to the version that currently stores it. Its commit lists the
    versions that still have live groups, each with its counts of ``written`` and ``live`` index rows.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._spark = spark
        self._versions = VersionLog(spark, path)
        self.keys = list(keys)
        self._root = self._versions.root

    @contextmanager
    def replace(
        self,
        groups: DataFrame,
        build_entries: Callable[[DataFrame, str], DataFrame] | None = None,
    ) -> Iterator[str]:
        """Yield a staging folder for the files of ``groups``, which has one row per group and may have extra columns.

        The folder gets its final name only when the block exits, because other programs may discover files by glob.
        Before the rename, the optional ``build_entries`` maps the groups and the staging URI to one or more index
        rows per group.
        """
        base = self._versions.latest()
        name = base.next_folder()
        staging_path = f"{self._root.path}/.{name}"
        yield staging_path
        entries = (
            build_entries(groups, f"{self._root.uri}/.{name}")
            if build_entries
            else groups
        )
        index = entries.selectExpr("*", f"{literal(name)} AS version")
        if base.content:
            # Wrap the keys in a struct to make the join null-safe.
            key = f"struct({', '.join(self.keys)}) AS group_key"
            unchanged = (
                self._index(base)
                .selectExpr("*", key)
                .join(groups.selectExpr(key), "group_key", "left_anti")
            )
            index = index.unionByName(unchanged.drop("group_key"))
        index.write.parquet(f"{staging_path}/groups")
        saved_index = self._spark.read.schema(index.schema).parquet(
            f"{staging_path}/groups"
        )
        live_counts = dict(saved_index.groupBy("version").count().collect())
        retained = {
            version: counts | {"live": live_counts[version]}
            for version, counts in (base.content or {}).items()
            if version in live_counts
        }
        self._root.rename(f".{name}", name)
        self._versions.commit(
            base,
            retained
            | {name: dict.fromkeys(("written", "live"), live_counts.get(name, 0))},
        )

    def groups(self) -> DataFrame | None:
        """Return the latest row of every committed group, or None before the first write."""
        latest = self._versions.latest()
        return self._index(latest).drop("version") if latest.content else None

    def locations(self) -> DataFrame:
        """Return the index with each group's current ``folder`` URI and an ``is_latest`` version flag."""
        latest = self._written()
        folder = f"concat({literal(self._root.uri)}, '/', version)"
        latest_name = literal(max(latest.content))
        location_exprs = (
            f"{folder} AS folder",
            f"version = {latest_name} AS is_latest",
        )
        return self._index(latest).selectExpr("* EXCEPT (version)", *location_exprs)

    def folders(self) -> list[str]:
        """Return the paths of all versions with live groups, plus the latest version, oldest first."""
        return self._paths(self._written().content)

    def read(self, read_folders: Callable[[list[str]], DataFrame]) -> DataFrame:
        """Read the current rows. ``read_folders`` must return a plain file scan of the given version folders.

        Fully superseded versions are skipped. Partially superseded ones are filtered in a single join with the index.
        """
        latest = self._written()
        partially_live = [
            name
            for name, counts in latest.content.items()
            if counts["live"] < counts["written"]
        ]
        rows = read_folders(
            self._paths([name for name in latest.content if name not in partially_live])
        )
        if not partially_live:
            return rows
        join_keys = [*self.keys, "version"]
        live_groups = stage_lookup_table(
            self._index(latest)
            .filter(f"array_contains({array_of(partially_live)}, version)")
            .select(*join_keys)
        )
        version = "concat('version=', substring_index(substring_index(_metadata.file_path, '/version=', -1), '/', 1))"
        older_rows = read_folders(self._paths(partially_live)).selectExpr(
            "*", f"{version} AS version"
        )
        join_condition = [
            older_rows[name].eqNullSafe(live_groups[name]) for name in join_keys
        ]
        return rows.unionByName(
            older_rows.join(live_groups, join_condition, "left_semi").drop("version")
        )

    def _written(self) -> Version:
        latest = self._versions.latest()
        if not latest.content:
            raise FileNotFoundError(
                f"Nothing has been written to {self._root.path} yet"
            )
        return latest

    def _paths(self, names: Sequence[str]) -> list[str]:
        return [f"{self._root.path}/{name}" for name in sorted(names)]

    def _index(self, version: Version) -> DataFrame:
        return self._spark.read.parquet(f"{self._paths(version.content)[-1]}/groups")


class Outputs:
    """A job's output folder. Defaults to a scratch folder that is removed when the application ends."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        if path is not None and not str(path).strip("/ "):
            raise ValueError(f"{path!r} is not an output folder")
        self.spark = spark
        self.path = (
            create_scratch_folder(spark, "output") if path is None else str(path)
        )

    def __contains__(self, name: str) -> bool:
        return self._versions(name).latest().number > 0

    @contextmanager
    def new_snapshot(self, name: str) -> Iterator[str]:
        """Yield a folder whose files replace the named output if the block exits without an error."""
        version_log = self._versions(name)
        base = version_log.latest()
        folder = base.next_folder()
        yield f"{version_log.root.path}/{folder}"
        version_log.commit(base, folder)

    def snapshot(self, name: str) -> str:
        """Return the path of the latest snapshot written by ``publish`` or ``new_snapshot``."""
        folder = self._versions(name).latest().content
        if not isinstance(folder, str):
            raise FileNotFoundError(
                f"No table {name} has been published under {self.path}"
            )
        return f"{self.path}/{name}/{folder}"

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` as a new snapshot of the table, and return them read back from storage."""
        with self.new_snapshot(name) as folder:
            rows.write.parquet(
                folder, partitionBy=list(partition_by), compression=TABLE_CODEC
            )
        return self.spark.read.schema(rows.schema).parquet(folder)

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish several tables concurrently."""
        writes = (partial(self.publish, name, rows) for name, rows in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def read(self, name: str) -> DataFrame:
        """Read the latest snapshot of a published table."""
        return self.spark.read.parquet(self.snapshot(name))

    def keyed(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ) -> KeyedTable:
        """Return the named ``KeyedTable`` in this folder."""
        return KeyedTable(
            self.spark,
            f"{self.path}/{name}",
            schema,
            keys,
            order,
            partition_by,
            cluster_by,
        )

    def merge(
        self, name: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> DataFrame:
        """Upsert ``rows`` into a keyed table with the same schema, and return the full updated table."""
        table = self.keyed(name, rows.schema, keys, order)
        table.upsert(rows)
        return table.read()

    def grouped(self, name: str, keys: Sequence[str]) -> GroupedOutput:
        """Return the named ``GroupedOutput`` in this folder."""
        return GroupedOutput(self.spark, f"{self.path}/{name}", keys)

    def _versions(self, name: str) -> VersionLog:
        return VersionLog(self.spark, f"{self.path}/{name}")
