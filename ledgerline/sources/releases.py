"""Tables of a data folder that are replaced together, or not at all.

A writer puts new tables into a folder of their own.  Readers find them
through a small file that is written last, so a job that stops at any point
leaves the old tables in place, and readers never see a mix of two loads.

    <data folder>/releases/<id>/<table>.parquet   written once, never changed
    <data folder>/_current/00000007.json          where each table lies; the highest number counts

Old releases stay readable for jobs that still use them.  ``unused_releases``
names those that no table is read from any more, for whoever clears storage.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class _Folder:
    """A data folder's files, through Hadoop, so that any file system works."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.jvm, self.root = spark._jvm, data_dir.rstrip("/")
        self.fs = self.path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def names(self, name: str) -> list[str]:
        path = self.path(name)
        return sorted(f.getPath().getName() for f in self.fs.listStatus(path)) if self.fs.exists(path) else []

    def current(self) -> tuple[int, dict[str, str]]:
        """Number and content of the newest list of tables; 0 and nothing before the first."""
        lists = [name for name in self.names("_current") if name.endswith(".json")]
        if not lists:
            return 0, {}
        stream = self.fs.open(self.path(f"_current/{lists[-1]}"))
        try:
            text = self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(lists[-1].removesuffix(".json")), json.loads(text)

    def switch(self, number: int, tables: dict[str, str]) -> None:
        """Write the list under a temporary name and give it its number in one step."""
        draft, final = self.path(f"_current/{uuid.uuid4().hex}.draft"), self.path(f"_current/{number:08d}.json")
        stream = self.fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(tables, indent=1, sort_keys=True).encode()))
        finally:
            stream.close()
        if self.fs.exists(final) or not self.fs.rename(draft, final):
            raise RuntimeError(f"another job has just replaced tables in {self.root}; run this one again")


def new_release(data_dir: str) -> str:
    """A new folder for tables that are to be published together."""
    return f"{data_dir.rstrip('/')}/releases/{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, data_dir: str, release: str, names) -> None:
    """Let readers of ``data_dir`` take the named tables from ``release``; all other tables stay as they are."""
    folder = _Folder(spark, data_dir)
    number, tables = folder.current()
    own = release.removeprefix(f"{folder.root}/")
    folder.switch(number + 1, tables | {name: f"{own}/{name}.parquet" for name in names})


def published(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The path of each published table of a data folder."""
    folder = _Folder(spark, data_dir)
    return {name: f"{folder.root}/{path}" for name, path in folder.current()[1].items()}


def unused_releases(spark: SparkSession, data_dir: str) -> list[str]:
    """Release folders that no table is read from: older loads, and loads that never finished."""
    folder = _Folder(spark, data_dir)
    used = {path.split("/")[1] for path in folder.current()[1].values()}
    return [f"{folder.root}/releases/{name}" for name in folder.names("releases") if name not in used]
