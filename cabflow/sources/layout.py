"""Path helpers: a shared work folder and overlap checks between datasets."""

from __future__ import annotations

import os
import posixpath
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def _norm(path: str) -> str:
    u = urlparse(path)
    p = u.path if u.scheme else path
    if not u.scheme or u.scheme == "file":
        p = os.path.realpath(p)
    p = posixpath.normpath(p)
    scheme = u.scheme if u.scheme and u.scheme != "file" else ""
    return f"{scheme}://{u.netloc}{p}" if scheme else p


def is_under(child: str, parent: str) -> bool:
    """Whether ``child`` equals ``parent`` or lies inside it, component-wise."""
    c, p = _norm(child), _norm(parent)
    return c == p or c.startswith(p.rstrip("/") + "/")


class OverlapError(ValueError):
    """Raised when a destination would overwrite the data being read."""


def check_no_overlap(df: DataFrame, destination: str) -> None:
    """Refuse a destination that contains an input file or sits in an input folder.

    Overwriting a path that the same job reads deletes the input before it
    is read.  The input file list is the file index Spark already holds on
    the driver; only its distinct folders are compared.
    """
    folders = {posixpath.dirname(_norm(f)) for f in df.inputFiles()}
    for folder in folders:
        if is_under(folder, destination) or is_under(destination, folder):
            raise OverlapError(f"destination {destination!r} overlaps input folder {folder!r}")


def withdrawn_folder(processed_root: str) -> str:
    """Where the names of files withdrawn from a processed layer are noted: beside it, so that rewriting it keeps them."""
    return f"{processed_root.rstrip('/')}-withdrawn-files"


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and published data of this session.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh temporary folder, which is then also set as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local path is not visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        root = tempfile.mkdtemp(prefix="cabflow-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work root, for one run of a job."""
    return posixpath.join(work_root(spark), "cabflow", f"{name}-{uuid.uuid4().hex[:12]}")
