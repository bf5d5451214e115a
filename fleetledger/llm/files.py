"""Binary files written and read by tasks in a folder that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or as an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_file(folder: str, name: str, parts) -> int:
    """Write the byte strings ``parts`` to a new file; returns its size.

    Tasks choose names that no other attempt uses, and report them in their output rows.
    Readers open reported files only, so what a lost attempt left behind is never read.
    """
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    size = 0
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
            size += len(part)
    return size
