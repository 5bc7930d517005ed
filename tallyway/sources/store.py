"""Directory-backed output tables with atomic commits, for batch loads, upserts and streaming writes.

Overwriting a Parquet directory deletes the old rows before the new ones are written, and appending duplicates
rows when a job is rerun. Each write therefore goes to a new directory, and a small JSON manifest listing the
active directories is published last. A job that fails before committing leaves the tables unchanged.
"""

import copy
import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from tallyway.files import File
from tallyway.operators.joins import fits_broadcast
from tallyway.workspace import new_scratch_path

# Compaction threshold: this many table parts at the same level are compacted into one part at the next level.
FOLD = 16

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Merge:
    """Rules for merging rows that share a ``key`` into a single row.

    Columns in ``summed`` are summed. All others come from the row with the highest ``latest_by`` value.
    """

    key: Sequence[str]
    latest_by: Sequence[str] = ()
    summed: Sequence[str] = ()

    def __call__(self, df: DataFrame) -> DataFrame:
        order_col = (
            col(self.latest_by[0])
            if len(self.latest_by) == 1
            else struct(*self.latest_by)
        )
        value_cols = [name for name in df.columns if name not in self.key]
        aggs = (
            (F.sum(name) if name in self.summed else max_by(name, order_col)).alias(
                name
            )
            for name in value_cols
        )
        return df.groupBy(*self.key).agg(*aggs).select(df.columns)


class Store:
    """Named tables under one ``path`` that are committed atomically. Supports a single writer at a time.

    Superseded directories are deleted only by the instance that wrote them; those from earlier runs are retained.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark)
        self._made: set[str] = set()
        self._state = {"version": 0, "tables": {}, "notes": {}}
        commits = [
            name for name in self._file("_commits").names() if name.endswith(".json")
        ]
        if commits:
            self._state = json.loads(self._file(f"_commits/{commits[-1]}").read_text())

    def __iter__(self) -> Iterator[str]:
        """Iterate over the table names."""
        return iter(self._state["tables"])

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def notes(self) -> dict:
        """Small JSON metadata values committed with the tables, such as stream progress."""
        return self._state["notes"]

    def folders(self, name: str) -> list[str]:
        """Return the directories containing a table's current data files."""
        return [
            f"{self.path}/{part['folder']}"
            for part in self._state["tables"][name]["parts"]
        ]

    def read(
        self, name: str, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. If it does not exist, return an empty DataFrame with ``fallback_schema``, if given."""
        if name not in self and fallback_schema is not None:
            return self.spark.createDataFrame([], fallback_schema).limit(0)
        return self._read_merged(name, self.folders(name))

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Atomically commit the writes and metadata changes in the ``with`` block, rolling back on failure."""
        previous_state = copy.deepcopy(self._state)
        try:
            yield
            if self._state == previous_state:
                return
            self._state["version"] += 1
            self._file(_commit_file(self._state)).publish_text(json.dumps(self._state))
        except BaseException:
            self._state = previous_state
            raise
        _log.info(
            "Committed version %d of %s in %s", self.version, list(self), self.path
        )
        self._made.add(_commit_file(self._state))
        # Retain the previous version's files for in-flight readers.
        for stale_path in (
            self._made
            - _referenced_paths(self._state)
            - _referenced_paths(previous_state)
        ):
            self._file(stale_path).remove()
            self._made.remove(stale_path)

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Overwrite the table with ``df``. Must be called within a commit."""
        part = {"folder": self._write(name, df, file_format), "folds": 0}
        self._state["tables"][name] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "parts": [part],
        }

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table. Must be called within a commit."""
        if name not in self:
            self.replace(name, df)
            return
        folder = self._write(name, df)
        if self._scan(name, [f"{self.path}/{folder}"]).isEmpty():
            return
        parts = self._state["tables"][name]["parts"]
        parts.append({"folder": folder, "folds": 0})
        while len(parts) >= FOLD and parts[-FOLD]["folds"] == parts[-1]["folds"]:
            folder = self._write(
                name, self._read_merged(name, self.folders(name)[-FOLD:])
            )
            parts[-FOLD:] = [{"folder": folder, "folds": parts[-1]["folds"] + 1}]

    def upsert(self, name: str, df: DataFrame, merge: Merge) -> None:
        """Upsert ``df``, which must have one row per key, into the table. Must be called within a commit.

        Uses merge-on-read: only the incoming rows are written, so write cost scales with the size of the change.
        """
        self.append(name, df)
        self._state["tables"][name].setdefault("merge", asdict(merge))

    def _write(self, name: str, df: DataFrame, file_format: str = "parquet") -> str:
        folder = f"{name}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        df.write.format(file_format).save(f"{self.path}/{folder}")
        self._made.add(folder)
        return folder

    def _read_merged(self, name: str, folders: list[str]) -> DataFrame:
        merge_config = self._state["tables"][name].get("merge")
        if merge_config is None or len(folders) == 1:
            return self._scan(name, folders)
        merge = Merge(**merge_config)
        base = self._scan(name, folders[:1])
        changes = self._scan(name, folders[1:])
        if fits_broadcast(base) or not fits_broadcast(changes):
            return merge(base.union(changes))
        # Large table with few changes: broadcast the changed key hashes to shuffle only potentially affected rows.
        changed_hashes = broadcast(
            changes.select(xxhash64(*merge.key).alias("_changed"))
        )
        join_condition = xxhash64(*merge.key) == col("_changed")
        matched, unmatched = (
            base.join(changed_hashes, join_condition, how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched.union(merge(matched.union(changes)))

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        table = self._state["tables"][name]
        return self.spark.read.load(
            folders, table["format"], StructType.fromJson(table["schema"])
        )

    def _file(self, relative_path: str) -> File:
        return File(self.spark, f"{self.path}/{relative_path}")


def _commit_file(state: dict) -> str:
    return f"_commits/{state['version']:010d}.json"


def _referenced_paths(state: dict) -> set[str]:
    return {
        _commit_file(state),
        *(
            part["folder"]
            for table in state["tables"].values()
            for part in table["parts"]
        ),
    }
