"""Binary files in a folder that all executors share, written and read inside tasks."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """Hadoop writes local paths as file:/x, and S3 ones as s3a://."""
    path = re.sub(r"^file:/+", "file:///", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def create_file(folder: str, suffix: str, name: str = "") -> tuple[str, pa.NativeFile]:
    """Open a file with a new name, so that a repeated task never meets an earlier attempt's file."""
    path = f"{folder}/{name or uuid.uuid4().hex}{suffix}"
    system, inner = _located(path)
    system.create_dir(inner.rpartition("/")[0])
    return path, system.open_output_stream(inner, compression=None)


def open_file(path: str) -> pa.NativeFile:
    system, inner = _located(path)
    return system.open_input_file(inner)
