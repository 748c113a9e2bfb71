"""Copy large tables in balanced slices, keep the copies in sync, and monitor the loads."""

from sliceload.operators.slicing import NO_KEY
from sliceload.plans import splits
from sliceload.plans.cleanup import clean_up
from sliceload.plans.copy import Mode, TableCopy, copy_table, copy_tables, load_slice
from sliceload.plans.restart import RestartableCopy
from sliceload.session import build_session
from sliceload.sinks.audit import AuditLog
from sliceload.sinks.table import PublishedTable
from sliceload.sinks.target import Target
from sliceload.sources.changes import ChangeLogLink
from sliceload.sources.deliveries import DeliveryLink
from sliceload.sources.links import CatalogLink, FolderLink, Source
from sliceload.workspace import Workspace

__all__ = [
    "NO_KEY",
    "AuditLog",
    "CatalogLink",
    "ChangeLogLink",
    "DeliveryLink",
    "FolderLink",
    "Mode",
    "PublishedTable",
    "RestartableCopy",
    "Source",
    "TableCopy",
    "Target",
    "Workspace",
    "build_session",
    "clean_up",
    "copy_table",
    "copy_tables",
    "load_slice",
    "splits",
]
