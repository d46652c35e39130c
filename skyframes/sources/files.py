"""Sink that writes one named file per row.

Label files and augmented images are addressed by name, so a table sink is not
enough. This is a Python data source: each task writes its rows itself, each
file first under a temporary name in the target folder and then renamed into
place, so a retried task replaces its own output instead of duplicating it and
readers never see half-written files. Names are checked so that none escapes
the output folder. The output folder must be shared storage on a cluster: a
mounted path, or a URI that Arrow can write (``hdfs://``, ``s3://``, ``gs://``).
Any other scheme is refused.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from skyframes.session import fresh_path, local_path

FORMAT = "skyframes_named_files"


def safe_target(folder: str, name: str) -> str:
    """Full path of ``name`` inside ``folder``; rejects names that leave it."""
    if not name or name.startswith("/") or "\\" in name:
        raise ValueError(f"invalid output name: {name!r}")
    parts = name.split("/")
    if any(p in ("", ".", "..") for p in parts):
        raise ValueError(f"invalid output name: {name!r}")
    return os.path.join(folder, *parts)


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the folder's path there; fails for schemes it cannot write."""
    plain = local_path(folder)
    if "://" not in plain:
        return fs.LocalFileSystem(), os.path.abspath(plain)
    return fs.FileSystem.from_uri(plain)


@dataclass
class WrittenFiles(WriterCommitMessage):
    count: int


class NamedFilesWriter(DataSourceWriter):
    def __init__(self, options):
        self.folder = options["path"]
        storage(self.folder)

    def write(self, iterator):
        written = 0
        store, folder = storage(self.folder)
        made = set()
        for row in iterator:
            target = safe_target(folder, row["name"])
            parent = os.path.dirname(target)
            if parent not in made:
                store.create_dir(parent)
                made.add(parent)
            tmp = f"{target}.{uuid.uuid4().hex}.part"
            with store.open_output_stream(tmp) as out:
                out.write(bytes(row["content"] or b""))
            store.move(tmp, target)
            written += 1
        return WrittenFiles(written)


class NamedFilesSource(DataSource):
    """``df.write.format("skyframes_named_files").option("path", folder)``: columns name, content."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return "name string, content binary"

    def writer(self, schema, overwrite):
        return NamedFilesWriter(self.options)


def write_named_files(df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` bytes to ``folder/<name>``, replacing a file of that name."""
    spark = df.sparkSession
    spark.dataSource.register(NamedFilesSource)
    df.select("name", "content").write.format(FORMAT).mode("append").option("path", folder).save()


def write_reports(folder: str, reports: dict[str, DataFrame]) -> None:
    """Write a job's reports as Parquet tables under a new ``folder/reports/run=<id>`` per run."""
    run = uuid.uuid4().hex
    for name, report in reports.items():
        report.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/reports/run={run}/{name}")


def computed_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    For costly results that are both written as files and returned: rendering or a
    model then runs once per frame.
    """
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
