"""Read and write files of the shared folder from inside tasks."""

from __future__ import annotations

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or an absolute path."""
    if "://" in uri or uri.startswith("file:"):
        scheme, _, rest = uri.partition(":")
        return fs.FileSystem.from_uri(f"{scheme}://{rest.lstrip('/') if scheme != 'file' else '/' + rest.lstrip('/')}")
    return fs.LocalFileSystem(), uri
