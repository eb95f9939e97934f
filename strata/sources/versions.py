"""Tables that are replaced without ever being incomplete.

Parquet files can't be changed in place, and emptying a folder before filling it
again loses the table if the writer stops.  So every replacement goes to a
folder of its own, ``{table}/version=3``, and counts from the moment its marker
file is written.  Readers take the latest marked version; a stopped writer leaves
a folder without a marker, which nobody reads.

A partitioned table needs no full copy for a small change.  A version may hold only some
partitions, which replace the ones before it, while the files of all others
stay as they are and go on being read.

One writer at a time is assumed.  Old versions are never removed here, so they serve
as a history until the owner of the storage clears them.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import types as T

from strata.operators.dealing import deal_by

VERSION = "version"
WHOLE, PARTIAL = "_whole", "_partitions"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@dataclass(frozen=True)
class Version:
    """A complete version; ``note`` is what its writer recorded, counts of rows among it."""

    number: int
    folder: str
    whole: bool
    note: dict = field(default_factory=dict)


def _note(fs, marker) -> dict | None:
    """The content of a marker file; None if its writer stopped before the end."""
    stream = fs.open(marker)
    try:
        return json.loads(bytes(stream.readAllBytes()) or b"null")
    except ValueError:
        return None
    finally:
        stream.close()


def _numbered(spark: SparkSession, table: str) -> list[tuple[int, object]]:
    fs, path = file_system(spark, table)
    folders = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(((int(f.getName().split("=")[1]), f) for f in folders if f.getName().startswith(f"{VERSION}=")), key=lambda x: -x[0])


def versions(spark: SparkSession, table: str, until: int | None = None, history: bool = False) -> list[Version]:
    """Complete versions that the table's content rests on, the latest first.

    With ``until``, as it was after that version; with ``history``, replaced ones too.
    """
    fs, _ = file_system(spark, table)
    found = []
    for number, folder in _numbered(spark, table):
        if until is not None and number > until:
            continue
        marker = next((s.getPath() for s in fs.listStatus(folder) if s.getPath().getName() in (WHOLE, PARTIAL)), None)
        note = _note(fs, marker) if marker else None
        if note is not None:
            found.append(Version(number, folder.toString(), marker.getName() == WHOLE, note))
            if found[-1].whole and not history:
                break
    return found


def _partition_folders(spark: SparkSession, version: Version) -> dict[str, str]:
    fs, path = file_system(spark, version.folder)
    return {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(path) if s.isDirectory() and "=" in s.getPath().getName()}


def read_versions(
    spark: SparkSession, table: str, schema: T.StructType, partitions: list | None = None, until: int | None = None
) -> DataFrame | None:
    """The table as its versions make it up, with the number of each row's version; None if there is none.

    ``partitions`` limits the read to the folders of these partition values.
    ``until`` gives the table as it was after that version.
    """
    found = versions(spark, table, until)
    if not found:
        return None
    live: dict[str, str] = {}
    for version in found:
        inner = _partition_folders(spark, version)
        live = {**(inner or {"": version.folder} if version.whole else inner), **live}
    if partitions is not None:
        live = {name: folder for name, folder in live.items() if name.split("=")[-1] in {str(x) for x in partitions}}
    schema = T.StructType([*schema.fields, T.StructField(VERSION, T.LongType())])
    if not live:
        return spark.createDataFrame([], schema)
    read = spark.read.schema(schema).option("basePath", table).parquet(*live.values())
    return read.select(*schema.names)


def write_version(
    rows: DataFrame,
    table: str,
    partition_by: str | None = None,
    partitions: list | None = None,
    metrics: list[Column] | None = None,
    keep: Column | None = None,
    note: dict | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> Version:
    """Write ``rows`` as the table's next version.

    Without ``partitions`` they are the whole table.  Otherwise they replace the
    partitions of these values, which may end up empty.  ``metrics`` are aggregates
    computed while writing and recorded in the version's note.  They cover all
    rows, of which only those that meet ``keep`` are written.  ``derive`` makes the stored
    columns out of ``rows`` after these were dealt to the partitions, while they are still narrow.
    """
    spark = rows.sparkSession
    fs, _ = file_system(spark, table)
    number = max((n for n, _ in _numbered(spark, table)), default=0) + 1
    folder = f"{table}/{VERSION}={number}"
    counts = Observation("version") if metrics else None
    if counts:
        rows = rows.observe(counts, *metrics)
    if keep is not None:
        rows = rows.where(keep)
    if partition_by:
        # One task, and so one file, for each partition.
        rows = deal_by(rows, partition_by)
    if derive:
        rows = derive(rows)
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for value in partitions or []:
        fs.mkdirs(path(f"{folder}/{partition_by}={value}"))
    note = {**(note or {}), **(counts.get if counts else {})}
    marker = fs.create(path(f"{folder}/{WHOLE if partitions is None else PARTIAL}"), False)
    marker.write(bytearray(json.dumps(note).encode()))
    marker.close()
    return Version(number, folder, partitions is None, note)
