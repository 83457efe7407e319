"""File I/O helpers for tasks that access storage shared by all executors."""

import uuid
from collections.abc import Iterable
from urllib.parse import quote

from pyarrow import NativeFile, fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for an unescaped, Hadoop-qualified URI."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def open_file(uri: str) -> NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def publish_file(uri: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file and rename it, so a failed task leaves no partial file at ``uri``."""
    filesystem, path = resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as output:
        output.writelines(chunks)
    filesystem.move(temp_path, path)
