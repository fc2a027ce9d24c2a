"""A log that tasks write to while they run, so that a retried task knows what it has done.

Entries are filed in numbered parts of one folder, which every executor has to
reach: a shared path, or an address that PyArrow's file systems know.
"""

from __future__ import annotations

import json
import re
import uuid

from pyarrow import fs


class Ledger:
    """Entries ``{key: value}`` of one part of the ledger in ``folder``; values are JSON."""

    def __init__(self, folder: str, part: int):
        # Hadoop writes local addresses with one slash, PyArrow with three.
        self._files, root = fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
        self._folder = f"{root.rstrip('/')}/part={part}"

    def read(self) -> dict[str, object]:
        """All entries; of several for one key, any."""
        entries = {}
        for found in self._files.get_file_info(fs.FileSelector(self._folder, allow_not_found=True)):
            if found.path.endswith(".json"):
                with self._files.open_input_stream(found.path) as file:
                    entries.update(json.loads(file.read()))
        return entries

    def add(self, entries: dict[str, object]) -> None:
        """Write ``entries`` to a file of their own, which readers see once it is whole."""
        self._files.create_dir(self._folder, recursive=True)
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with self._files.open_output_stream(path) as file:
            file.write(json.dumps(entries).encode())
        self._files.move(path, f"{path}.json")
