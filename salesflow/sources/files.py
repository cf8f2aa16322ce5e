"""The few file operations that Spark's readers and writers don't offer, on any storage
that Spark itself can reach."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def state(spark: SparkSession, path: str) -> tuple[int, ...] | None:
    """When a folder or file was last changed, its size and number of files; ``None`` if absent."""
    try:
        files, place = _place(spark, path)
        content = files.getContentSummary(place)
        return files.getFileStatus(place).getModificationTime(), content.getLength(), content.getFileCount()
    except Py4JJavaError:
        return None


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _place(spark, path)
    return files.exists(place)


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names of all entries of a folder, none if it does not exist."""
    files, place = _place(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    files, place = _place(spark, path)
    files.delete(place, True)


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Make ``path`` a file of ``text``, whole or not at all; false if it is there already.

    The text is written beside it and then renamed without overwriting, so of two writers
    at the same time only one succeeds.
    """
    files, place = _place(spark, path)
    draft = place.getParent().suffix(f"/.{place.getName()}.{spark._jvm.java.util.UUID.randomUUID()}")
    out = files.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), spark._jsc.hadoopConfiguration())
    keep = spark._sc._gateway.new_array(getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(place), keep)
        return True
    except Py4JJavaError as failure:
        files.delete(draft, False)
        if failure.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
