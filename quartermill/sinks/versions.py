"""Versioned outputs that can be replaced without deleting data.

Each version is written to its own folder and then committed by updating a pointer file next to the
version folders. A failed write leaves the last committed version current and its readers unaffected.
"""

import json
from collections.abc import Mapping
from datetime import UTC, datetime

from quartermill.sources.file_store import FileStore
from quartermill.workspace import make_unique_name

CURRENT_VERSION_FILE = "_current.json"


def get_next_version_folder(store: FileStore) -> str:
    """Return a new version folder name. Raises FileExistsError if the store has unrelated files."""
    store.for_replacement()
    return make_unique_name(f"version_{datetime.now(UTC):%Y%m%d_%H%M%S}")


def commit_version(store: FileStore, version: Mapping) -> None:
    """Mark a fully written version as current, recording its `folder` and any other metadata."""
    store.write("", CURRENT_VERSION_FILE, json.dumps(version).encode())


def read_current_version(store: FileStore) -> dict | None:
    """Return the current version's metadata, or None if no version has been committed."""
    is_published = store.exists(name=CURRENT_VERSION_FILE)
    return json.loads(store.read("", CURRENT_VERSION_FILE)) if is_published else None
