"""File tracking for append-only tables that support compaction.

Appends go to `<name>.parquet` and compacted files to `<name>.compacted`. A versioned manifest there
lists the active compacted files and the files they supersede. A manifest is committed once its
empty marker file exists, so readers see every row exactly once even if a compaction is interrupted.
"""

import json
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jobtide.sources import files


class Manifest(NamedTuple):
    """File paths relative to the data folder. Superseded files are no longer needed by readers."""

    version: int = 0
    merged: Collection[str] = ()
    superseded: Collection[str] = ()


@dataclass(frozen=True)
class AppendOnlyTable:
    """File-level access to a table in a data folder."""

    spark: SparkSession
    folder: str
    name: str
    schema: str

    def manifest(self) -> Manifest:
        """Return the latest committed manifest, or an empty one if there is none."""
        markers = files.glob_paths(self.spark, self._manifest_file("*", "done"))
        if not markers:
            return Manifest()
        version = max(
            int(marker.rpartition("/")[2].removesuffix(".done")) for marker in markers
        )
        text = files.read_text(self.spark, self._manifest_file(version, "json"))
        return Manifest(**json.loads(text))

    def select(self, *expressions: str, only: Iterable[str] | None = None) -> DataFrame:
        """Select SQL expressions from the active files, or from the URIs in `only`.

        Expressions can reference the `_metadata` column.
        """
        if only is not None:
            selected = self._within_folder(only)
        elif (manifest := self.manifest()).version:
            appended = self._listed(self._appended).difference(manifest.superseded)
            selected = appended.union(manifest.merged)
        else:
            df = self.spark.read.schema(self.schema).parquet(
                f"{self.folder}/{self._appended}"
            )
            return df.selectExpr(*expressions)

        schemas = {
            self._appended: self.schema,
            self._merged: f"{self.schema}, run string, bin int",
        }
        dfs = []
        for root, schema in schemas.items():
            if paths := [
                f"{self.folder}/{file}" for file in selected if file.startswith(root)
            ]:
                reader = self.spark.read.schema(schema).option(
                    "basePath", f"{self.folder}/{root}"
                )
                dfs.append(reader.parquet(*sorted(paths)).selectExpr(*expressions))
        return dfs[0].union(dfs[1]) if len(dfs) > 1 else dfs[0]

    def supersede(self, uris: Iterable[str], df: DataFrame) -> None:
        """Supersede the files at `uris` with `df`, writing one file per `extract_date` and `bin`."""
        previous = self.manifest()
        replaced = self._within_folder(uris)
        run_path = f"{self._merged}/run={uuid4().hex}"
        partition_cols = ["extract_date", "bin"]
        binned_df = df.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, "id"
        )
        binned_df.write.partitionBy(partition_cols).parquet(f"{self.folder}/{run_path}")

        merged = set(previous.merged) - replaced | self._listed(run_path)
        superseded = self._listed(self._appended) & replaced.union(previous.superseded)
        superseded |= self._listed(self._merged) - merged
        updated = Manifest(previous.version + 1, sorted(merged), sorted(superseded))
        text = json.dumps(updated._asdict(), indent=1)
        files.write_text(self.spark, self._manifest_file(updated.version, "json"), text)
        files.write_text(self.spark, self._manifest_file(updated.version, "done"), "")

    @property
    def _appended(self) -> str:
        return f"{self.name}.parquet"

    @property
    def _merged(self) -> str:
        return f"{self.name}.compacted/rows"

    def _manifest_file(self, version: int | str, suffix: str) -> str:
        return f"{self.folder}/{self.name}.compacted/manifests/{version}.{suffix}"

    def _listed(self, root: str) -> set[str]:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return self._within_folder(reader.parquet(f"{self.folder}/{root}").inputFiles())

    def _within_folder(self, uris: Iterable[str]) -> set[str]:
        """Convert URIs to relative paths, which stay valid if the data folder is moved."""
        prefix = files.absolute_path(self.spark, self.folder).rstrip("/") + "/"
        return {unquote(urlsplit(uri).path).removeprefix(prefix) for uri in uris}
