"""Binary files in the shared work folder, written and read by Spark's tasks.

A task writes to a name of its own and returns it in its rows. Only the rows of
attempts that succeeded reach the stored manifest, so what a lost or repeated
attempt leaves is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession

from profitlens.sources.scratch import fresh_work_path

#: Neighbouring ranges are read together up to this many bytes.
READ_BYTES = 16 << 20
#: Names that Spark has for stores, and those that Arrow has for them.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
KNOWN_SCHEMES = ("file", "hdfs", "viewfs", "s3", "gs", "gcs", "abfs", "abfss")


def arrow_path(path: str) -> str:
    """``path`` as Arrow names it; ``ValueError`` for a store that Arrow can't reach."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path
    scheme = ARROW_SCHEMES.get(scheme.lower(), scheme.lower())
    if scheme not in KNOWN_SCHEMES:
        raise ValueError(f"Binary files can't be kept in {path}: set spark.checkpoint.dir to one of {', '.join(KNOWN_SCHEMES)}")
    return f"{scheme}:{rest}"


def file_folder(spark: SparkSession, label: str) -> str:
    """A new folder for binary files in the shared work folder."""
    return arrow_path(fresh_work_path(spark, label))


def new_file(folder: str, label: str):
    """A path under ``folder`` that nothing else uses, and an open stream to it."""
    path = f"{folder}/{label}-{uuid.uuid4().hex}"
    system, local = fs.FileSystem.from_uri(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(local)


def read_range(path: str, begin: int, size: int) -> bytes:
    """``size`` bytes of a file from ``begin`` on; fewer at its end."""
    system, local = fs.FileSystem.from_uri(path)
    with system.open_input_file(local) as file:
        return file.read_at(size, begin)


def read_in_turn(path: str, begin: int, sizes: list[int]) -> Iterator[bytes]:
    """The ranges of ``sizes`` bytes that follow each other from ``begin`` on."""
    at = 0
    while at < len(sizes):
        end, held = at + 1, sizes[at]
        while end < len(sizes) and held + sizes[end] <= READ_BYTES:
            held += sizes[end]
            end += 1
        content, place = read_range(path, begin, held), 0
        for size in sizes[at:end]:
            yield content[place : place + size]
            place += size
        at, begin = end, begin + held
