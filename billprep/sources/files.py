"""Small files and moves on the file system that Spark uses for a path.

State folders, commit records and export files are reached through Hadoop's
``FileSystem``, so a path means the same place here as in a DataFrame reader or
writer, whatever store it names.  File contents never pass through here, only
records of a few bytes, names and moves.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _at(path: str):
    spark = SparkSession.active()
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(path: str) -> bool:
    fs, p = _at(path)
    return fs.exists(p)


def names(folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, hidden ones left out; empty if it does not exist."""
    fs, p = _at(folder)
    found = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(n for n in found if not n.startswith((".", "_")))


def data_files(folder: str, depth: int) -> list[str]:
    """Paths of the files ``depth`` folders below ``folder``, hidden ones left out."""
    fs, p = _at(f"{folder}/{'*/' * depth}[!._]*")
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or ())


def read_text(path: str) -> str:
    fs, p = _at(path)
    stream = fs.open(p)
    try:
        return SparkSession.active()._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(path: str, text: str) -> None:
    """Write a small file so that it only ever appears complete, in place of any earlier one."""
    folder, name = path.rsplit("/", 1)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, p = _at(part)
    stream = fs.create(p)
    stream.write(text.encode("utf-8"))
    stream.close()
    move([(part, path)])


def move(moves: list[tuple[str, str]]) -> None:
    """Give complete files, each a source and a target, their final names in place of any earlier ones."""
    if not moves:
        return
    spark = SparkSession.active()
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, _ = _at(moves[0][1])
    for folder in {target.rsplit("/", 1)[0] for _, target in moves}:
        fs.mkdirs(hadoop.Path(folder))

    def place(source: str, target: str) -> None:
        src, dst = hadoop.Path(source), hadoop.Path(target)
        if not fs.rename(src, dst):  # most stores refuse where the target exists
            kind = getattr(hadoop, "Options$Rename")
            replace = spark.sparkContext._gateway.new_array(kind, 1)
            replace[0] = kind.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(src, dst, replace)

    with ThreadPoolExecutor(8) as pool:
        for _ in pool.map(lambda m: place(*m), moves):
            pass
