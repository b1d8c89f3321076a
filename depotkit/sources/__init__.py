"""Read ERP tables and publish job outputs."""

from depotkit.sources.snapshot import Snapshot
from depotkit.sources.store import Draft, TableStore, Version, open_snapshot, open_store

__all__ = ["Draft", "Snapshot", "TableStore", "Version", "open_snapshot", "open_store"]
