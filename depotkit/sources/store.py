"""Versioned table store that publishes all outputs of a run atomically.

A run writes its files to a new folder under `runs/`, where they are not yet visible to readers. It
then commits by adding a small numbered manifest to `versions/` that lists every table's current
folders. A run that fails before the commit has no effect. Nothing is ever overwritten or deleted.
"""

import json
import logging
import threading
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depotkit.plans.parallel import run_concurrently
from depotkit.sources.files import HadoopFolder, allocate_scratch_folder, scratch_scope
from depotkit.sources.schemas import SCHEMAS
from depotkit.sources.snapshot import Snapshot, with_user_columns_restored

log = logging.getLogger(__name__)

_commit_lock = threading.Lock()


class ConcurrentUpdate(RuntimeError):
    """Raised when another run replaced a table between this run's read and its commit."""


class ConflictingRun(ValueError):
    """Raised when a run's settings or input conflict with those recorded in the store."""


@dataclass(frozen=True)
class Manifest:
    """Contents of a version file. Folder paths are relative to the store root."""

    number: int = 0
    # The input snapshot, which supplies the tables that no run has replaced.
    base: str | None = None
    tables: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    # ID of the last micro-batch committed by each stream.
    batches: dict[str, int] = field(default_factory=dict)
    # Name, settings and outputs of the run that created this version.
    run_name: str | None = None
    settings: dict[str, str] = field(default_factory=dict)
    written: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """Read-only view of the store as of one commit."""

    store: "TableStore"
    manifest: Manifest

    def folders(self, name: str) -> list[str]:
        """Return the folders of a table or export, oldest first; empty if never published."""
        return [
            f"{self.store.root}/{part}" for part in self.manifest.tables.get(name, [])
        ]

    def table(self, name: str, newest: int = 0) -> DataFrame:
        """Read a published table, optionally limited to its last `newest` parts."""
        return self._read(name, self.manifest.tables.get(name, [])[-newest:])

    def written(self, name: str) -> DataFrame:
        """Read the rows written to a table or log by the run that created this version."""
        part = self.manifest.written.get(name)
        return self._read(name, [part] if part else [])

    def appended(
        self, name: str, schema: StructType, after_version: int = 0
    ) -> DataFrame:
        """Read the rows appended to a log after `after_version`, through this version."""
        run_outputs = [
            m.written
            for m in self.store.history(after_version + 1, self.manifest.number)
        ]
        folders = [
            f"{self.store.root}/{written[name]}"
            for written in run_outputs
            if name in written
        ]
        return self.store.spark.read.schema(schema).parquet(*folders)

    def snapshot(self) -> Snapshot:
        """Return this version's ERP tables, using the base snapshot for unpublished ones."""
        base = self.store.base or self.manifest.base
        paths = open_snapshot(self.store.spark, base).paths if base else {}
        paths.update(
            {name: self.folders(name)[0] for name in SCHEMAS if self.folders(name)}
        )
        return Snapshot(self.store.spark, paths)

    def _read(self, name: str, parts: list[str]) -> DataFrame:
        if not parts:
            raise LookupError(
                f"version {self.manifest.number} of {self.store.root} has no {name}"
            )
        reader = self.store.spark.read.schema(
            StructType.fromJson(self.manifest.schemas[name])
        )
        return reader.parquet(*[f"{self.store.root}/{part}" for part in parts])


class Draft:
    """The uncommitted outputs of a run."""

    def __init__(
        self, start: Version, run_name: str | None, settings: dict[str, str]
    ) -> None:
        self.start = start
        self.run_name = run_name
        self.settings = settings
        self.batches: dict[str, int] = {}
        self._run_folder = f"runs/{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}
        self._schemas: dict[str, StructType] = {}
        self._tables: dict[str, list[str]] = {}

    def replace(self, **tables: DataFrame) -> None:
        """Write full replacements for the given tables concurrently."""
        self._write(tables)
        self._tables.update({name: [self._written[name]] for name in tables})

    def add_part(self, name: str, df: DataFrame, in_place_of: int = 0) -> None:
        """Add a part to a table, replacing its last `in_place_of` parts."""
        self._write({name: df})
        parts = self.start.manifest.tables.get(name, [])
        self._tables[name] = [*parts[: len(parts) - in_place_of], self._written[name]]

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a log. Appends from concurrent runs do not conflict."""
        self._write({name: df})

    def export_folder(self, name: str) -> str:
        """Allocate a folder for files of any format, replacing the last export of that name."""
        self._written[name] = f"{self._run_folder}/{name}"
        self._tables[name] = [self._written[name]]
        return self._path(name)

    def withdraw(self, *names: str) -> None:
        """Unpublish the given tables so that readers fall back to the input snapshot."""
        self._tables.update({name: [] for name in names})

    def written(self, name: str) -> DataFrame:
        """Read back a table written to this draft, to derive another from it."""
        return self.start.store.spark.read.schema(self._schemas[name]).parquet(
            self._path(name)
        )

    def applied_to(self, latest: Manifest) -> Manifest:
        """Check for write conflicts and build the next manifest on top of `latest`."""
        for name in self._tables:
            if latest.tables.get(name) != self.start.manifest.tables.get(name):
                raise ConcurrentUpdate(
                    f"{name} was published again while this run was working"
                )
        schemas = {name: schema.jsonValue() for name, schema in self._schemas.items()}
        return Manifest(
            number=latest.number + 1,
            base=self.start.store.input_address() or latest.base,
            tables={**latest.tables, **self._tables},
            schemas={**latest.schemas, **schemas},
            batches={**latest.batches, **self.batches},
            run_name=self.run_name,
            settings=self.settings,
            written=self._written,
        )

    def _write(self, tables: dict[str, DataFrame]) -> None:
        tables = {name: with_user_columns_restored(df) for name, df in tables.items()}
        for name, df in tables.items():
            self._written[name] = f"{self._run_folder}/{name}.parquet"
            self._schemas[name] = df.schema
        writes = [
            partial(df.write.parquet, self._path(name)) for name, df in tables.items()
        ]
        run_concurrently(self.start.store.spark, writes)

    def _path(self, name: str) -> str:
        return f"{self.start.store.root}/{self._written[name]}"


@dataclass(frozen=True)
class TableStore:
    """A versioned output folder that overlays the input snapshot in `base`.

    Threads within one application can publish concurrently. Separate applications can too,
    provided the file system rejects a rename onto an existing file, as HDFS does.
    """

    spark: SparkSession
    root: str
    base: str | None = None
    start_number: int | None = None

    def current(self) -> Version:
        """Return the latest published version, or an empty version if there is none."""
        return self.version(self._latest_number())

    def version(self, number: int) -> Version:
        """Load a version by number. Published versions are numbered from 1."""
        if number == 0:
            return Version(self, Manifest())
        content = self._folder("versions").read_text(_version_file(number))
        return Version(self, Manifest(**json.loads(content)))

    def history(self, first: int, last: int) -> list[Manifest]:
        """Return the manifests of versions `first` through `last`, inclusive."""
        reads = [partial(self.version, number) for number in range(first, last + 1)]
        return [version.manifest for version in run_concurrently(self.spark, reads)]

    def input_address(self) -> str | None:
        """Return the fully qualified path of the input folder, if one is set."""
        return self.base and HadoopFolder(self.spark, self.base).qualified()

    def check_input(self, latest: Version) -> None:
        """Reject an input that would be silently shadowed by tables published from another."""
        published = [name for name in SCHEMAS if latest.folders(name)]
        if published and self.input_address() not in (None, latest.manifest.base):
            raise ConflictingRun(
                f"{self.root} holds {', '.join(published)} from another input than {self.base}; "
                "give the store itself as the input, or rebase it first"
            )

    def rebase(self) -> Version:
        """Reset the ERP tables to the input folder, keeping logs, messages and earlier versions."""
        draft = Draft(self.current(), None, {})
        draft.withdraw(*SCHEMAS)
        with _commit_lock:
            return self._commit(draft)

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List the table folders not referenced by the latest `keep_versions` versions.

        The store's owner can delete these. Folders appended to logs are never listed.
        """
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        parts = [
            {part for parts in manifest.tables.values() for part in parts}
            for manifest in self.history(1, self._latest_number())
        ]
        expired = (
            set().union(*parts[:-keep_versions]).difference(*parts[-keep_versions:])
        )
        return sorted(f"{self.root}/{part}" for part in expired)

    def starting_from(self, version: Version) -> "TableStore":
        """Return this store with runs pinned to read `version` instead of the latest one."""
        return replace(self, start_number=version.manifest.number)

    def publish(
        self,
        write_outputs: Callable[[Draft], None],
        run_name: str | None = None,
        settings: Mapping[str, object] | None = None,
    ) -> Version:
        """Call `write_outputs` to populate a draft, then commit it atomically.

        Named runs are idempotent: a rerun returns the version published the first time, or
        raises `ConflictingRun` if that run used different `settings` or a different input.
        """
        latest = self.current()
        self.check_input(latest)
        start = self.version(self.start_number) if self.start_number else latest
        serialized_settings = {
            name: str(value) for name, value in (settings or {}).items()
        }
        draft = Draft(start, run_name, serialized_settings)
        if existing := self._repeated(draft, latest):
            return existing
        with scratch_scope(self.spark):
            write_outputs(draft)
        with _commit_lock:
            return self._commit(draft)

    def mark(self, name: str, settings: Mapping[str, object] | None = None) -> Version:
        """Tag the current state so that a restarted run resolves `name` to the same version."""
        return self.publish(lambda draft: None, name, settings)

    def _commit(self, draft: Draft) -> Version:
        while True:
            latest = self.current()
            if existing := self._repeated(draft, latest):
                return existing
            manifest = draft.applied_to(latest.manifest)
            self._remember_name(latest.manifest)
            content = json.dumps(asdict(manifest))
            if self._folder("versions").create_text(
                _version_file(manifest.number), content
            ):
                for part in manifest.written.values():
                    log.info("version %d holds %s/%s", manifest.number, self.root, part)
                return Version(self, manifest)

    def _remember_name(self, manifest: Manifest) -> None:
        """Index a version by its run name before a newer version supersedes it."""
        if manifest.run_name:
            self._folder("names").create_text(
                _run_name_file(manifest.run_name), str(manifest.number)
            )

    def _repeated(self, draft: Draft, latest: Version) -> Version | None:
        """Return the version already published under the draft's run name, if any."""
        if existing := self._finished(draft.run_name, latest):
            recorded = {**existing.manifest.settings, "input": existing.manifest.base}
            requested = {
                **draft.settings,
                "input": self.input_address() or existing.manifest.base,
            }
            if conflicts := [
                f"{name} {recorded[name]}"
                for name in recorded
                if recorded[name] != requested.get(name)
            ]:
                raise ConflictingRun(
                    f"{draft.run_name} has already run, with {', '.join(conflicts)}"
                )
        return existing

    def _finished(self, run_name: str | None, latest: Version) -> Version | None:
        if run_name is None:
            return None
        if run_name == latest.manifest.run_name:
            return latest
        names = self._folder("names")
        file = _run_name_file(run_name)
        return self.version(int(names.read_text(file))) if names.has(file) else None

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Numbers have no gaps, so skip listing."""
        versions = self._folder("versions")
        latest, step = 0, 1
        while step:
            if versions.has(_version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _folder(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.root}/{name}")


def _version_file(number: int) -> str:
    return f"{number:010d}.json"


def _run_name_file(run_name: str) -> str:
    return quote(run_name, safe="")


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Open a snapshot of a folder of `<table>.parquet` entries, or of a store's latest version."""
    latest = TableStore(spark, str(folder)).current()
    if latest.manifest.number:
        return latest.snapshot()
    return Snapshot(spark, {name: f"{folder}/{name}.parquet" for name in SCHEMAS})


def open_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> TableStore:
    """Open the store at `output`, using the tables in `folder` as its base snapshot.

    If `output` is omitted, the run writes to a scratch folder that lasts for the application's life.
    """
    if output is None:
        return TableStore(
            spark, allocate_scratch_folder(spark, "store"), base=str(folder)
        )
    store = TableStore(spark, str(output))
    if (
        HadoopFolder(spark, str(folder)).qualified()
        != HadoopFolder(spark, store.root).qualified()
    ):
        store = replace(store, base=str(folder))
        store.check_input(store.current())
        return store
    if not store.current().manifest.number:
        raise ValueError("only a store can be both the input and the output of a job")
    return store
