"""Direct access from Spark tasks to individual files under a root on shared storage.

Spark's built-in file sources skip empty and hidden files and generate their own output file names.
A mirror needs every file under its exact name, so tasks use the file system directly.
"""

import os
import re
import uuid
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

# Internal state folders under the root. Spark's readers skip them because of the underscore.
PARTIAL_FILES_PREFIX = "_state/partial/"
DELETE_MARKERS_PREFIX = "_state/deleted/"
VERSION_METADATA_PREFIX = "_state/versions/"

# Name prefixes expected in Spark output: data files, metadata files, the checksums of both, and
# table version folders.
SPARK_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._", "version_")


class StoredFile(NamedTuple):
    """A file entry in a folder listing."""

    name: str
    size_bytes: int
    modified_ms: int


class FileStore:
    """File storage under `root`, which is a mounted path or an `hdfs://`, `s3a://` or `gs://` URI.

    A folder is a relative path ending in `/`, or empty for the root itself.

    Files are soft-deleted, as in a versioned bucket: a delete marker hides the file but its
    content is retained, so a bad source listing can never cause data loss. Writing the file
    again clears the marker.
    """

    def __init__(self, root: str):
        self._known_folders: set[str] = set()
        if root.startswith("file:") or "://" not in root:
            self._fs = fs.LocalFileSystem()
            self._base = os.path.abspath(re.sub("^file:(//)?", "", root))
            self.root = f"file:{self._base}"
        else:
            self.root = root.rstrip("/")
            self._fs, self._base = fs.FileSystem.from_uri(
                re.sub("^s3a:", "s3:", self.root)
            )

    def address(self, folder: str = "", name: str = "") -> str:
        """Return the URI of a folder or file for use with Spark readers and writers."""
        return f"{self.root}/{folder}{name}"

    def exists(self, folder: str = "", name: str = "") -> bool:
        """Return whether the path exists on storage, ignoring delete markers."""
        return (
            self._fs.get_file_info(self._path(folder, name)).type
            != fs.FileType.NotFound
        )

    def files(self, folder: str, deleted: bool = False) -> list[StoredFile]:
        """List a folder's active files or, with `deleted`, soft-deleted files still using space.

        A missing folder is treated as empty; any other error is raised.
        """
        markers = self._entries(DELETE_MARKERS_PREFIX + folder)
        deleted_names = {marker.base_name for marker in markers if marker.size}
        return [
            StoredFile(entry.base_name, entry.size, entry.mtime_ns // 1_000_000)
            for entry in self._entries(folder)
            if (entry.base_name in deleted_names) == deleted
        ]

    def folders(self, folder: str = "") -> list[str]:
        """List immediate subfolders, including hidden ones but excluding internal state folders."""
        selector = fs.FileSelector(self._path(folder), allow_not_found=True)
        subfolders = (
            f"{folder}{entry.base_name}/"
            for entry in self._fs.get_file_info(selector)
            if entry.type == fs.FileType.Directory
        )
        return sorted(
            set(subfolders)
            - {PARTIAL_FILES_PREFIX, DELETE_MARKERS_PREFIX, VERSION_METADATA_PREFIX}
        )

    def read(self, folder: str, name: str) -> bytes:
        """Read a whole file."""
        with self.open(folder, name) as file:
            return file.read()

    def open(self, folder: str, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._fs.open_input_file(self._path(folder, name))

    def write(
        self, folder: str, name: str, content: bytes, modified_ms: int | None = None
    ) -> None:
        """Create or replace a file atomically, so that readers never see a partial write.

        `modified_ms` is applied on mounted storage; object stores keep the upload time.
        """
        self._publish(self._path(folder, name), content, modified_ms)
        marker = self._path(DELETE_MARKERS_PREFIX + folder, name)
        if self._fs.get_file_info(marker).size:
            self._publish(marker, b"")

    def delete(self, folder: str, name: str) -> None:
        """Soft-delete a file. Does nothing if the file does not exist."""
        if self.exists(folder, name):
            self._publish(
                self._path(DELETE_MARKERS_PREFIX + folder, name), b"deleted\n"
            )

    def create(self, folder: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.create_dir(self._path(folder))

    def for_replacement(self) -> str:
        """Check that the root is safe for a Spark writer to overwrite, and return its URI.

        Raises FileExistsError if the root contains anything other than Spark output.
        """
        for entry in self._fs.get_file_info(
            fs.FileSelector(self._base, allow_not_found=True)
        ):
            if not entry.base_name.startswith(SPARK_OUTPUT_PREFIXES):
                raise FileExistsError(
                    f"Not replacing {self.root}, which holds {entry.base_name}"
                )
        return self.root

    def _path(self, folder: str, name: str = "") -> str:
        parts = [*folder.split("/"), name]
        if parts[-2] or folder.startswith("/") or ".." in parts or "/" in name:
            raise ValueError(
                f"Not a folder and file name inside the store: {folder!r}, {name!r}"
            )
        return f"{self._base}/{folder}{name}".rstrip("/")

    def _entries(self, folder: str) -> list[fs.FileInfo]:
        selector = fs.FileSelector(self._path(folder), allow_not_found=True)
        return [entry for entry in self._fs.get_file_info(selector) if entry.is_file]

    def _publish(
        self, path: str, content: bytes, modified_ms: int | None = None
    ) -> None:
        temp_path = self._path(PARTIAL_FILES_PREFIX, uuid.uuid4().hex)
        for parent in {
            file.rpartition("/")[0] for file in (temp_path, path)
        } - self._known_folders:
            self._fs.create_dir(parent)
            self._known_folders.add(parent)
        stream = self._fs.open_output_stream(temp_path)
        try:
            with stream:
                stream.write(content)
            if modified_ms is not None and isinstance(self._fs, fs.LocalFileSystem):
                os.utime(temp_path, ns=(modified_ms * 1_000_000,) * 2)
            self._fs.move(temp_path, path)
        except BaseException:
            self._fs.delete_file(temp_path)
            raise
