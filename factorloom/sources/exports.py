"""Export directories, which are read by downstream tools and so must contain only current files."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from factorloom.sources.tables import OutputFolder, resolve_hadoop_path, path_exists

ARCHIVE_DIR = "_earlier_exports"


def is_exported(out: OutputFolder, name: str) -> bool:
    return path_exists(out.spark, f"{out.path}/{name}/_SUCCESS")


def _move_path(out: OutputFolder, source: str, destination: str) -> None:
    (fs, src), (_, dst) = (
        resolve_hadoop_path(out.spark, f"{out.path}/{name}")
        for name in (source, destination)
    )
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"Could not move {src} to {dst}")


def export(out: OutputFolder, name: str, write_fn: Callable[[str], None]) -> None:
    """Write to a staging directory with ``write_fn``, then publish it as the export ``name`` once complete.

    The previous export is archived under ``_earlier_exports``; nothing is deleted.
    """
    run_prefix = f"{ARCHIVE_DIR}/{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    write_fn(f"{out.path}/{run_prefix}-unfinished")
    fs, success_marker = resolve_hadoop_path(
        out.spark, f"{out.path}/{run_prefix}-unfinished/_SUCCESS"
    )
    fs.createNewFile(success_marker)
    if is_exported(out, name):
        _move_path(out, name, f"{run_prefix}-replaced")
    _move_path(out, f"{run_prefix}-unfinished", name)
