"""Versioned tables that apply corrections by replacing partitions.

Each update appends a load with the full new contents of the affected partitions, and readers resolve each partition
to its latest load. Updates are therefore atomic and idempotent, and never overwrite the state they were computed
from. Each update also writes a small index that maps partitions to loads, which avoids listing the directories of
earlier loads.
"""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenorline.operators.reshape import union_feeds
from tenorline.runtime.folders import Folder
from tenorline.sources.outputs import LoadTable

PARTITION_COLUMN = "part"
# Load ID suffix that marks a full overwrite, which also drops any partitions absent from the load.
COMPLETE_SUFFIX = "-complete"


class VersionedTable:
    """A table with partition-level updates identified by increasing version numbers, such as streaming batch IDs.

    ``partition_expr`` computes each row's partition value, which is used in directory names. It should have low
    cardinality and contain only digits, letters, ``-`` and ``_``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_expr: Column,
    ):
        self.spark = spark
        self._loads = LoadTable(spark, path, schema)
        self._partition = partition_expr.cast("string").alias(PARTITION_COLUMN)

    def next_version(self) -> int:
        return max(self._versions(), default=-1) + 1

    def read(
        self, partitions: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding version ``before``, optionally limited to ``partitions``."""
        load_paths = self._sources(partitions, before)
        return self._loads.read_paths(
            [f"{path}/{PARTITION_COLUMN}={name}" for name, path in load_paths.items()]
        )

    def superseded(self) -> list[str]:
        """Return the load paths that are safe to archive: neither readers nor a retry of the last update need them."""
        versions = self._versions()
        latest_version = max(versions, default=0)
        referenced_paths = set(self._sources(None, before=latest_version).values())
        older_paths = (
            self._loads.load_path(load_id)
            for version, load_id in versions.items()
            if version < latest_version
        )
        return [path for path in older_paths if path not in referenced_paths]

    def replace(self, df: DataFrame, version: int, complete: bool = False) -> DataFrame:
        """Replace the partitions present in ``df``, or the whole table if ``complete``, and return the stored load."""
        load_id = self._versions().get(
            version, f"{version:012d}{COMPLETE_SUFFIX if complete else ''}"
        )
        self._loads.append(df.select("*", self._partition), load_id, [PARTITION_COLUMN])
        if not (index_file := self._index(version)).exists():
            index_file.write_text(json.dumps(self._holders(before=version + 1)))
        return self._loads.read([load_id])

    def merge(
        self,
        df: DataFrame,
        version: int,
        merge_fn: Callable[[DataFrame], DataFrame],
        complete: bool = False,
    ) -> DataFrame:
        """Merge ``df`` into the affected partitions, or the whole table if ``complete``, and return their new contents.

        ``merge_fn`` is applied to the union of the new and existing rows. ``df`` is evaluated twice unless
        ``complete`` is set.
        """
        partitions = (
            None
            if complete
            else {
                row[PARTITION_COLUMN]
                for row in df.select(self._partition).distinct().collect()
            }
        )
        return self.replace(
            merge_fn(union_feeds([df, self.read(partitions, before=version)])),
            version,
            complete,
        )

    def _sources(
        self, partitions: Collection[str] | None, before: int | None
    ) -> dict[str, str]:
        """Map each partition to the path of the latest load that contains it."""
        partition_loads = self._holders(before).items()
        return {
            name: self._loads.load_path(load_id)
            for name, load_id in partition_loads
            if partitions is None or name in partitions
        }

    def _holders(self, before: int | None) -> dict[str, str]:
        """Map each partition to its latest load ID. A load's directory is listed only if it has no index yet."""
        partition_loads: dict[str, str] = {}
        for version, load_id in reversed(self._versions().items()):
            if before is not None and version >= before:
                continue
            if (index_file := self._index(version)).exists():
                return json.loads(index_file.read_text()) | partition_loads
            partition_loads = (
                dict.fromkeys(
                    Folder(self.spark, self._loads.load_path(load_id)).names(
                        f"{PARTITION_COLUMN}="
                    ),
                    load_id,
                )
                | partition_loads
            )
            if load_id.endswith(COMPLETE_SUFFIX):
                break
        return partition_loads

    def _index(self, version: int) -> Folder:
        return self._loads.folder / f"_index/{version:012d}.json"

    def _versions(self) -> dict[int, str]:
        return {
            int(load_id.removesuffix(COMPLETE_SUFFIX)): load_id
            for load_id in self._loads.load_ids()
        }
