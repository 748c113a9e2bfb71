"""Reclaim the storage left behind by partition exchanges."""

from __future__ import annotations

from datetime import timedelta
from enum import StrEnum
from functools import cache

from sliceload.sinks.target import Target


class FolderState(StrEnum):
    LIVE = "LIVE"
    """The current version of a partition."""

    KEPT = "KEPT"
    """The previous version of a partition, retained for running queries and rollback."""

    PENDING = "PENDING"
    """Data staged by a copy that may still swap it in."""

    REMOVED = "REMOVED"
    """Obsolete or abandoned data that this call deleted."""

    REMOVABLE = "REMOVABLE"
    """Obsolete or abandoned data written by another process. It is reported but not deleted."""


def clean_up(
    target: Target,
    keep_replaced: bool = True,
    abandoned_after: timedelta = timedelta(days=7),
) -> dict[str, FolderState]:
    """Delete the target's obsolete partition folders and return the state of every folder.

    States are derived only from the catalog and the staging folders. Only stages created by this
    process are deleted, so a wrong location or a corrupt journal cannot destroy anyone else's data;
    leave REMOVABLE folders to the storage retention policy. The table stays readable throughout.
    """
    live, stages = target.locations(), target.stages
    history = [
        (part, folder) for part, folder in stages.replaced() if folder != live.get(part)
    ]
    replaced_folders = {folder for _, folder in history}
    retained_folders = set(dict(history).values()) if keep_replaced else set()
    is_abandoned = cache(lambda root: stages.is_abandoned(root, abandoned_after))

    def clean_up_folder(folder: str) -> FolderState:
        if folder in retained_folders:
            return FolderState.KEPT
        if folder not in replaced_folders and not is_abandoned(
            folder.rpartition("/")[0]
        ):
            return FolderState.PENDING
        return (
            FolderState.REMOVED
            if stages.files.remove_own(folder)
            else FolderState.REMOVABLE
        )

    states = {folder: clean_up_folder(folder) for folder in target.unused_folders()}
    parents = {
        f.rpartition("/")[0]
        for f, state in states.items()
        if state is FolderState.REMOVED
    }
    for root in parents - {target.location()}:
        if not stages.files.names(root):
            stages.files.remove_own(root)
    return dict.fromkeys(live.values(), FolderState.LIVE) | states
