"""Files that tasks read and write themselves, in any store that Arrow's file systems reach."""

from __future__ import annotations

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def open_read(path: str):
    store, inner = locate(path)
    return store.open_input_file(inner)


def open_write(path: str):
    """Open a new file, creating its folder where the store has folders."""
    store, inner = locate(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def delete_own_files(paths: list[str]) -> None:
    """Delete files that the calling job wrote earlier in the same run."""
    for path in paths:
        store, inner = locate(path)
        store.delete_file(inner)
