"""A store of released models: numbered versions under a name, published whole or not at all.

``<store>/<name>/<version>/`` holds the tables of one release.  A publisher first
claims the next free number, writes its tables there and finally creates the empty
file ``_PUBLISHED``, which takes one atomic step in any file system or object store.
Readers only see numbers that have it, so a release that is being written, or was
never finished, does not exist for them.  Nothing is ever changed or deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

_PUBLISHED = "_PUBLISHED"


def _files(spark: SparkSession, path: str):
    """The file system of ``path``, and ``path`` in its terms."""
    own = spark._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark._jsc.hadoopConfiguration()), own


def _create(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists."""
    files, own = _files(spark, path)
    if files.exists(own):
        return False
    try:
        files.create(own, False).close()
    except Exception:
        if files.exists(own):  # another publisher was faster
            return False
        raise
    return True


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    files, own = _files(spark, folder)
    names = [s.getPath().getName() for s in files.listStatus(own)] if files.exists(own) else []
    return sorted(int(n) for n in names if n.isdigit())


def versions(spark: SparkSession, store: str, name: str) -> list[int]:
    """Published versions of ``name``, oldest first."""
    def is_published(version: int) -> bool:
        files, marker = _files(spark, f"{store}/{name}/{version}/{_PUBLISHED}")
        return files.exists(marker)

    return [v for v in _numbers(spark, f"{store}/{name}") if is_published(v)]


def publish(spark: SparkSession, store: str, name: str, save: Callable[[str], None]) -> int:
    """Release what ``save(folder)`` writes as the next version of ``name``; returns its number.

    If ``save`` fails, nothing is published.
    """
    taken = _numbers(spark, f"{store}/{name}/_claims")
    version = max(taken, default=0) + 1
    while not _create(spark, f"{store}/{name}/_claims/{version}"):
        version += 1
    folder = f"{store}/{name}/{version}"
    save(folder)
    _create(spark, f"{folder}/{_PUBLISHED}")
    return version


def find(spark: SparkSession, store: str, name: str, version: int | None = None) -> tuple[int, str]:
    """Number and folder of a published version of ``name``, by default the newest."""
    known = versions(spark, store, name)
    if not known or version not in (None, *known):
        raise LookupError(f"no published {'version' if version is None else f'version {version}'} of model {name!r}")
    version = known[-1] if version is None else version
    return version, f"{store}/{name}/{version}"
