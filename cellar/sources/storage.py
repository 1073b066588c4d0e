"""Where jobs keep intermediate and output data.

Jobs that materialise data (checkpoints that cut lineage, tables written by a
job that has no explicit target) use the shared folder the cluster names in
``spark.checkpoint.dir``.  Only in local mode, where every executor shares the
driver's disk, does an unset setting fall back to a fresh local folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="cellar-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the checkpoint folder for one job's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/cellar-{label}-{uuid.uuid4().hex[:12]}"


def same_path(a: str, b: str) -> bool:
    """True when two paths name the same location (scheme and trailing slashes ignored)."""

    def norm(p: str) -> str:
        p = str(p)
        if p.startswith("file:"):
            p = p[len("file:"):]
            while p.startswith("//"):
                p = p[1:]
        return os.path.normpath(p) if "://" not in p else p.rstrip("/")

    return norm(a) == norm(b)


def refuse_overwrite_of_source(target: str, sources) -> None:
    """Raise when ``target`` is one of ``sources``: rewriting a table while reading it loses it."""
    for s in sources:
        if s is not None and same_path(target, s):
            raise ValueError(f"refusing to write {target!r}: it is also an input of this job")


def set_in_place(spark: SparkSession, new: str, target: str) -> str:
    """Move the folder ``new`` to ``target`` and return where the folder that was there has gone.

    Nothing is deleted: the old folder stays beside the new one under a name of its own.  If the second move fails, the
    first one is undone.
    """
    jvm = spark.sparkContext._jvm
    before = f"{target.rstrip('/')}-before-{uuid.uuid4().hex[:12]}"
    old, fresh, kept = (jvm.org.apache.hadoop.fs.Path(p) for p in (target, new, before))
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(old, kept):
        raise OSError(f"cannot move {target!r} aside")
    if not fs.rename(fresh, old):
        fs.rename(kept, old)
        raise OSError(f"cannot move {new!r} to {target!r}")
    return before
