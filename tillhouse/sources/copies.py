"""Byte copies of files, made inside tasks with PyArrow."""

import posixpath
import re
import shutil
import sys
from collections.abc import Iterable
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Tasks receive this module's functions with their closures, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def locate(uri: str) -> tuple[FileSystem, str]:
    """PyArrow's file system and path for one of Hadoop's URIs."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="%/:@"))


def concatenate_files(
    source_uris: Iterable[str], system: FileSystem, target: str
) -> None:
    """Stream the sources, in turn, into a file that gets its name only when it is complete."""
    folder = posixpath.dirname(target)
    draft = f"{folder}/.{uuid4().hex}"
    system.create_dir(folder)
    with system.open_output_stream(draft, compression=None) as copy:
        for source_system, source in map(locate, source_uris):
            with source_system.open_input_stream(source, compression=None) as original:
                shutil.copyfileobj(original, copy)
    system.move(draft, target)
