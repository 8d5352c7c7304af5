"""Tables kept as numbered full snapshots in a shared folder.

A report table (hours x provinces) stays small at any input size, so each
write produces a complete new snapshot ``<root>/version-<n>``.  Version ``n``
is always computed from version ``n - 1`` and written with overwrite, so a
replayed micro-batch rewrites the same version with the same content and
the table never double counts.  Readers take the highest finished version
(one with a ``_SUCCESS`` marker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "version-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` unless it exists, so that a stream can watch it from the start."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:012d}"


def _version_names(spark: SparkSession, root: str) -> list[int]:
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    return sorted(int(st.getPath().getName()[len(_PREFIX):]) for st in fs.listStatus(hroot)
                  if st.isDirectory() and st.getPath().getName().startswith(_PREFIX))


def _finished(spark: SparkSession, root: str, version: int) -> bool:
    fs, _ = _fs(spark, root)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        version_path(root, version), "_SUCCESS")
    return bool(fs.exists(marker))


def finished_versions(spark: SparkSession, root: str) -> list[int]:
    return [v for v in _version_names(spark, root) if _finished(spark, root, v)]


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Highest finished version (below ``before``): one listing, then a
    marker check from the newest name down, usually a single check."""
    for version in reversed(_version_names(spark, root)):
        if before is not None and version >= before:
            continue
        if _finished(spark, root, version):
            return version
    return None


# Versions this process wrote, per table folder: only these may be pruned.
_WRITTEN: dict[str, set[int]] = {}


def prune(spark: SparkSession, root: str, keep: int = 3) -> None:
    """Delete versions this process wrote, except the newest ``keep``.

    A long-running stream writes one version per micro-batch; keeping a few
    lets a replayed batch still read its predecessor and readers finish.
    Versions written by other runs (or the seed) are never touched.
    """
    mine = sorted(_WRITTEN.get(root, set()))
    newest = set(_version_names(spark, root)[-keep:])
    fs, _ = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    for version in mine[:-keep] if keep else mine:
        if version in newest:
            continue
        fs.delete(jvm.org.apache.hadoop.fs.Path(version_path(root, version)), True)
        _WRITTEN[root].discard(version)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no finished snapshot under {root}")
    return read_version(spark, root, version)


def write_version(df: DataFrame, root: str, version: int, files: int = 1) -> None:
    """Write one snapshot; small report tables go to few files.

    A shuffle brings the finished rows together.  Merely coalescing them would
    put the steps before the write, and the memory of each, into one task.
    """
    df.repartition(files).write.mode("overwrite").parquet(version_path(root, version))
    _WRITTEN.setdefault(root, set()).add(version)


def create_table(df: DataFrame, root: str) -> None:
    """Seed a table with its existing contents as version 0."""
    write_version(df, root, 0)


def merge_by_key(base: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Insert or overwrite by key, never delete.

    Every base row whose key appears in ``changes`` is replaced (all of its
    repeats), every other base row stays exactly as it is.
    """
    changed_keys = changes.select(*key).distinct()
    kept = base.join(changed_keys, [base[k].eqNullSafe(changed_keys[k]) for k in key],
                     "left_anti")
    return kept.unionByName(changes.select(*base.columns))


def upsert_version(spark: SparkSession, root: str, changes: DataFrame, key: list[str],
                   version: int) -> None:
    """Write ``version`` = previous finished version merged with ``changes``."""
    previous = latest_version(spark, root, before=version)
    if previous is None:
        merged = changes
    else:
        base = read_version(spark, root, previous)
        merged = merge_by_key(base, changes, key)
    write_version(merged, root, version)


def replace_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``version`` as exactly ``df`` (tables that are rebuilt each batch)."""
    write_version(df, root, version)


def append(df: DataFrame, root: str) -> None:
    """Plain inserts: running the same job twice stores its rows twice."""
    df.write.mode("append").parquet(root)


def with_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])
