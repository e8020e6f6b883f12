"""Managed folders: all deletes go through here and are limited to folders this process created.

Each folder has a random name that is tracked in memory, so no argument, setting or stored file can
redirect a delete to another path, and data written by earlier processes is never touched.
"""

import uuid

from feedlake.sources.filesystem import FileSystem

_made: set[str] = set()


def new_managed_folder(parent: str, prefix: str) -> str:
    """Register and return a unique path under `parent` for the caller to write to."""
    _made.add(path := f"{parent}/{prefix}-{uuid.uuid4().hex}")
    return path


def remove_if_managed(fs: FileSystem, path: str) -> bool:
    """Delete a path from `new_managed_folder`, or a direct subfolder of one.

    For any other path, do nothing and return False.
    """
    parent, _, name = path.rpartition("/")
    is_managed = path in _made or (parent in _made and name in fs.names_in(parent))
    if is_managed:
        fs.delete(path)
    return is_managed
