"""Open a folder URI from Python code on an executor."""

from __future__ import annotations

#: Hadoop's names of stores that pyarrow knows by another scheme.
SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs"}


def pyarrow_uri(uri: str) -> str:
    """The URI as pyarrow spells it: Spark reads ``s3a://``, pyarrow ``s3://``."""
    scheme, mark, rest = uri.partition("://")
    return f"{SCHEMES.get(scheme, scheme)}{mark}{rest}"


def open_folder(uri: str):
    """pyarrow's file system for ``uri``, and the folder's path in it."""
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(pyarrow_uri(uri))
