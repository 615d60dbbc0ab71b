"""NumPy arrays in a folder that all workers share, mapped into memory for reading.

Workers map files of a mounted folder directly.  From any other store, a worker
process copies each file once into its own temporary folder, which goes when
the process ends.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs


def _mounted(folder: str) -> str | None:
    url = urlparse(folder)
    return url.path if url.scheme in ("", "file") else None


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Store an array; it appears under its name only when it is complete."""
    path = _mounted(folder)
    if path:
        os.makedirs(path, exist_ok=True)
        draft = os.path.join(path, f".{uuid.uuid4().hex}.npy")
        np.save(draft, array)
        os.replace(draft, os.path.join(path, name))
        return
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    draft = f"{path}/.{uuid.uuid4().hex}.npy"
    with store.open_output_stream(draft) as out:
        np.lib.format.write_array(out, array)
    store.move(draft, f"{path}/{name}")


@lru_cache(maxsize=1)
def _copies() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="arrays-")


@lru_cache(maxsize=4096)
def load(folder: str, name: str) -> np.ndarray:
    """A stored array, read only where it is looked at."""
    path = _mounted(folder)
    if path is None:
        store, source = fs.FileSystem.from_uri(folder)
        path = _copies().name
        fs.copy_files(f"{source}/{name}", f"{path}/{name}", source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
    array = np.load(os.path.join(path, name), mmap_mode="r")
    return array.view(np.ndarray)
