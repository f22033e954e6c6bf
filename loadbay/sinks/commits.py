"""A commit log that tracks the current contents of a folder.

A writer puts its data in new subfolders and then adds one small numbered JSON file under ``_commits``.
Readers use the highest-numbered commit, so writes are atomic. Concurrency control is optimistic: if two
writers start from the same commit, the second to commit fails.
"""

import json
from collections.abc import Mapping

from loadbay import storage


def read_last_commit(folder: str) -> dict:
    """Return the metadata and `number` of the latest commit in `folder`, or an empty dict if there is none."""
    names = (
        entry.base_name.removesuffix(".json")
        for entry in storage.list_folder(f"{folder}/_commits")
    )
    number = max((int(name) for name in names if name.isdigit()), default=None)
    if number is None:
        return {}
    return {
        **json.loads(
            b"".join(storage.read_chunks(f"{folder}/_commits/{number:010d}.json"))
        ),
        "number": number,
    }


def write_commit(folder: str, previous_commit: Mapping, **metadata: object) -> None:
    """Write `metadata` to `folder` as the commit following `previous_commit`, as returned by `read_last_commit`.

    Raises `FileExistsError` if another writer has committed in the meantime.
    """
    name = f"{previous_commit.get('number', 0) + 1:010d}.json"
    with storage.fresh_folder(f"{folder}/_commits", storage.STAGING_PREFIX) as staging:
        storage.write_file(
            f"{staging}/{name}", [json.dumps(metadata, indent=1).encode()], staging
        )
        storage.commit_file(f"{staging}/{name}", f"{folder}/_commits/{name}")
