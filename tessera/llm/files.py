"""Files in the folder shared by a cluster, as tasks open them."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.fs


def opened(path: str, write: bool = False) -> pa.NativeFile:
    """A file to read from any place, or a new one to write; its folder is made if needed. ``s3a`` addresses are those of ``s3``."""
    files, at = pa.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    if not write:
        return files.open_input_file(at)
    files.create_dir(at.rpartition("/")[0])
    return files.open_output_stream(at, compression=None)
