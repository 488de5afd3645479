"""Files that tasks write and read next to Spark's own tables."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

import numpy as np
from pyarrow import fs


def open_output(uri: str):
    """An output stream on any file system that Arrow knows; folders are made as needed."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_input(uri: str):
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the path is mounted, else read."""
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        with open_input(uri) as file:
            return np.frombuffer(file.read(), dtype)
    with open(path := unquote(parts.path), "rb") as file:
        empty = not file.read(1)
    return np.empty(0, dtype) if empty else np.memmap(path, dtype, "r")
