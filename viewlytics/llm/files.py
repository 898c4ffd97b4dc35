"""Plain binary files in shared storage, written and read by Spark tasks.

``folder`` is a path or URI that every executor reaches: an absolute path on a shared mount, or an object store or
HDFS address that pyarrow can open. Local paths are memory-mapped on reading; other stores are read one shard at a
time.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow.fs as pafs


def new_file(folder: str, suffix: str):
    """A new file with a name of its own, so that a task that runs twice never touches the other's: (path, stream)."""
    system, root = pafs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}.{suffix}"
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{root.rstrip('/')}/{name}")


def mapped(path: str, dtype: str) -> np.ndarray:
    """The file's numbers, memory-mapped where the store allows it."""
    system, where = pafs.FileSystem.from_uri(path)
    if not system.get_file_info(where).size:
        return np.zeros(0, dtype=dtype)
    if isinstance(system, pafs.LocalFileSystem):
        return np.memmap(where, dtype=dtype, mode="r")
    with system.open_input_file(where) as stream:
        return np.frombuffer(stream.readall(), dtype=dtype)
