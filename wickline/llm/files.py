"""Read and write binary files in shared storage from tasks, using Arrow filesystems."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``location`` once it is complete.

    A failed attempt leaves a hidden temporary file behind, and a retry overwrites the file with identical content.
    """
    filesystem, path = _resolve_filesystem(location)
    directory, name = posixpath.split(path)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if ":/" not in location:
        return LocalFileSystem(), location
    # Hadoop uses the s3a:// scheme for S3 and does not percent-encode paths.
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
