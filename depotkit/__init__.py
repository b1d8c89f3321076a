"""Reports, maintenance jobs, streams and models over a wholesale distributor's ERP tables."""

from depotkit.session import build_session
from depotkit.sources import Snapshot, TableStore, open_snapshot, open_store
from depotkit.sources.files import scratch_scope

__all__ = [
    "Snapshot",
    "TableStore",
    "build_session",
    "open_snapshot",
    "open_store",
    "scratch_scope",
]
