"""Binary files in the cluster's shared storage, opened from inside tasks.

Paths are URIs as Spark knows them (``file:``, ``hdfs:``, ``s3:``, ``gs:``) or
absolute paths.  Writers give every task attempt a file name of its own and
report it in a row, so only files named in committed rows count and a retried
or repeated task does no harm.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path inside it."""
    return fs.FileSystem.from_uri(uri)


def new_file(uri: str, suffix: str) -> tuple[str, object]:
    """Create an unused file under the folder; returns its name and the open stream."""
    system, folder = open_folder(uri)
    system.create_dir(folder, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, system.open_output_stream(f"{folder}/{name}", compression=None)


def open_file(uri: str, name: str):
    """A random-access reader for one file of the folder."""
    system, folder = open_folder(uri)
    return system.open_input_file(f"{folder}/{name}")
