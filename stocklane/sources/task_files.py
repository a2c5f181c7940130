"""Opening files inside tasks, on any file system that Arrow knows: local, HDFS, S3, GCS or Azure."""

import io
import re
import sys
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Tasks carry this code with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1 << 20


def resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Arrow's file system and path for a Hadoop path, which is not escaped and names S3 by its connector."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", address), safe="/:@"))


def open_stream(address: str) -> BinaryIO:
    """A file to be read from start to end, decompressed if its suffix calls for that."""
    file_system, path = resolve_filesystem(address)
    return io.BufferedReader(file_system.open_input_stream(path), BUFFER_BYTES)
