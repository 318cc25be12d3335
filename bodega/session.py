"""Where jobs keep the tables they write.

Jobs that materialize tables (loads, snapshots, stream sinks and their
checkpoints) write under the cluster's shared checkpoint folder, read from
the session's ``spark.checkpoint.dir``; a deployment may instead name a
warehouse folder with ``spark.bodega.warehouse.dir``, and without either a
session on a single machine uses its SQL warehouse folder. Each input root gets its own
sub-folder, so the same job over the same input always finds its earlier
output (which is what makes reruns and restarts safe).
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from bodega.sources.sinks import read_if_stored

WAREHOUSE_CONF = "spark.bodega.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session, without a trailing slash."""
    for key in (WAREHOUSE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder that all machines share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def work_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Stable folder for outputs derived from the input tables under ``root``."""
    tag = hashlib.sha1(os.path.abspath(root).encode() if "://" not in root else root.encode()).hexdigest()[:12]
    base = shared_dir(spark) + "/bodega/" + tag
    return "/".join([base, *parts])


def state_dir(spark: SparkSession, root: str, name: str) -> str:
    """Folder for state that a job resumes (stream checkpoints, incremental
    batches): keyed by the input root and by the library code, so a new
    version of the code starts its own state instead of resuming state whose
    layout or meaning may differ."""
    return work_dir(spark, root, f"{name}-{_source_digest()[:12]}")


@functools.lru_cache(maxsize=1)
def _source_digest() -> str:
    """Digest of the library's own source, so stored loads made by a different
    version of the code are never reused."""
    import bodega

    h = hashlib.sha1()
    base = os.path.dirname(bodega.__file__)
    for dirpath, _, files in sorted(os.walk(base)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(dirpath, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint of input files (path, size, modification time) and code.

    Reads only file-system metadata, with one call for each level of folders, not for each file.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1(_source_digest().encode())
    for p in paths:
        pattern = re.sub(r"([\[\]{}*?\\])", r"\\\1", p)
        fs = jvm.org.apache.hadoop.fs.Path(p).getFileSystem(conf)
        while files := fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)):
            # The time of the last access changes with every read.
            listing = re.sub(r" access_time=\d+;", "", jvm.org.apache.commons.lang3.ArrayUtils.toString(files))
            h.update(listing.encode())
            if "isDirectory=true" not in listing:
                break
            pattern += "/*"
    return h.hexdigest()


# Loads this process has verified or finished: target -> (signature, folder).
_VERIFIED: dict[str, tuple[str, str]] = {}


def ensure_loaded(
    spark: SparkSession, target: str, signature: str, load: Callable[[str], None], force: bool = False
) -> str:
    """Folder of the load under ``target`` that was made from the inputs and code of
    ``signature``. Runs ``load(folder)`` first if there is none, or if ``force`` is set.

    There are two folders. A load is written, once, to the one that readers do not
    use, and published by writing a one-row table that names it. So a load that
    stops midway changes nothing for readers, and the next run starts it again.
    """
    published = f"{target}/published"
    current = None if force else _VERIFIED.get(target)
    if current is None:
        stored = read_if_stored(spark, published, "signature string, folder string")
        current = stored and stored.head()
    if not force and current and current[0] == signature:
        _VERIFIED[target] = tuple(current)
        return current[1]
    folder = f"{target}/b" if current and current[1].endswith("/a") else f"{target}/a"
    load(folder)
    row = spark.createDataFrame([(signature, folder)], "signature string, folder string")
    row.coalesce(1).write.mode("overwrite").parquet(published)
    _VERIFIED[target] = (signature, folder)
    return folder
