"""File system access for Python code running inside Spark tasks."""

import re

from pyarrow import fs


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and a path within it."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path
