"""Partitions of a stored table, each kept as a row of versions.

Every write of a partition makes a new folder in it, ``_version-<number>-<id>``.  Spark puts the
marker ``_SUCCESS`` there as the last step of a finished job, and the valid version is the latest
one with a marker.  So a run that ends while it writes leaves the version before it in force, and
readers that have begun keep their files.  The names begin with an underscore, so
that a reader who doesn't know about versions sees none of them rather than all.

Finding the latest earlier partition must not list every file of every
partition (a table-wide file listing grows with the table), so only the
first levels of folders are listed through the Hadoop file system of the path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

VERSION = "_version-"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path, hadoop_path.getFileSystem(conf)


def committed_partitions(
    spark: SparkSession, table_root: str, column: str, marked: bool = True
) -> list[str]:
    """Values of ``column`` with a committed ``column=value`` folder under ``table_root``.

    With ``marked`` false the marker is not asked for: other systems land files without it.
    """
    root, fs = _file_system(spark, table_root)
    if not fs.exists(root):
        return []
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and (not marked or _committed(fs, status.getPath())):
            values.append(name[len(prefix):])
    return values


def _versions(fs, folder) -> list:
    """Finished versions in a partition folder, oldest first."""
    if not fs.exists(folder):
        return []
    found = [x.getPath() for x in fs.listStatus(folder) if x.getPath().getName().startswith(VERSION)]
    return sorted((x for x in found if fs.exists(x.suffix("/_SUCCESS"))), key=lambda x: x.getName())


def _committed(fs, folder) -> bool:
    return fs.exists(folder.suffix("/_SUCCESS")) or bool(_versions(fs, folder))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds the result of a finished write."""
    folder, fs = _file_system(spark, path)
    return _committed(fs, folder)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    folder, fs = _file_system(spark, path)
    return fs.exists(folder)


def valid_version(spark: SparkSession, path: str) -> str:
    """The folder with the files of a partition that are in force.

    A partition written without versions is its own folder.
    """
    folder, fs = _file_system(spark, path)
    found = _versions(fs, folder)
    return found[-1].toString() if found else path


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of finished versions that a later one has replaced."""
    folder, fs = _file_system(spark, path)
    return [x.toString() for x in _versions(fs, folder)[:-1]]


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder name in a partition; it is in force once a finished job has marked it."""
    folder, fs = _file_system(spark, path)
    started = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(name[len(VERSION):].split("-")[0]) for name in started if name.startswith(VERSION)]
    return f"{path}/{VERSION}{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex}"


def adopt_version(spark: SparkSession, written: str, path: str) -> None:
    """Make the files that a finished job of this run wrote to ``written`` the valid version of a partition."""
    source, fs = _file_system(spark, written)
    target, _ = _file_system(spark, next_version(spark, path))
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise RuntimeError(f"{written} can't become {target}")
    fs.create(target.suffix("/_SUCCESS")).close()


def with_open_files(spark: SparkSession, files: int) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks write to ``files`` folders at a time without sorting."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.maxConcurrentOutputFileWriters", files)
    return own


def remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same run."""
    folder, fs = _file_system(spark, path)
    fs.delete(folder, True)
