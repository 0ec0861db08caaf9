"""One run per table at a time, across callers that know nothing of each other.

A run holds a lease: a small file under ``<root>/_leases/<table>/``, created so that only one caller can succeed,
and written anew every few seconds. A caller that finds a fresh lease is refused at once. A lease that has not been
written for a while belongs to a run that died, and the next caller takes the following number. Ages are measured
by the shared storage's clock, never by the callers' own. The storage must create files exclusively, as HDFS,
local and mounted file systems do.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import SparkSession

from lakeshift.lakefs import LakeFS
from lakeshift.operators.unload import Counters, UnloadError, UnloadRequest, UnloadResult, identity_location, resolve_unload, unload, utc_today
from lakeshift.sources.warehouse import Warehouse

LEASE_DIR = "_leases"
LEASE_SECONDS = 60.0


class TableBusy(UnloadError):
    """Another run holds the table."""

    def __init__(self, table: str):
        super().__init__("busy", f"another run is exporting {table}")


class TableLease:
    """A context manager that holds ``table`` under ``lake_root``, or raises :class:`TableBusy`.

    ``seconds`` is how long a dead holder keeps others out. A holder that could not write its lease for so long must
    count it as lost: :meth:`check` then raises.
    """

    def __init__(self, spark: SparkSession, lake_root: str, table: str, seconds: float = LEASE_SECONDS):
        self.fs, self.table, self.seconds = LakeFS(spark), table, seconds
        self.folder = f"{lake_root.rstrip('/')}/{LEASE_DIR}/{table.lower()}"
        self.path, self._ended, self._lost = "", threading.Event(), False

    def _fresh(self) -> dict[int, bool]:
        """Whether each lease was written lately, by its number."""
        clock = f"{self.folder}/.clock-{uuid.uuid4().hex}"
        self.fs.create_exclusively(clock)
        try:
            times = self.fs.modified(self.folder)
        finally:
            self.fs.delete_own(clock)
        now = times[clock.rsplit("/", 1)[1]]
        return {int(name): now - written < self.seconds * 1000 for name, written in times.items() if name.isdigit()}

    def __enter__(self) -> TableLease:
        self.fs.mkdirs(self.folder)
        leases = self._fresh()
        if any(leases.values()):
            raise TableBusy(self.table)
        number = max(leases, default=0) + 1
        path = f"{self.folder}/{number}"
        if not self.fs.create_exclusively(path):
            raise TableBusy(self.table)
        # A holder thought dead may have given back a lower number just now; the highest fresh number counts.
        if any(fresh and other > number for other, fresh in self._fresh().items()):
            self.fs.delete_own(path)
            raise TableBusy(self.table)
        self.path = path
        threading.Thread(target=self._renew, daemon=True).start()
        return self

    def _renew(self) -> None:
        missed = 0
        while not self._ended.wait(self.seconds / 6):
            try:
                self.fs.touch(self.path)
                missed = 0
            except Exception:  # storage may be away for a moment; check() reports when it is for too long
                missed += 1
                self._lost = self._lost or missed >= 5

    def check(self) -> None:
        """Raise if the lease may have passed to another run."""
        if self._lost:
            raise UnloadError("write", f"the lease on {self.table} was lost")

    def __exit__(self, *error) -> None:
        self._ended.set()
        self.fs.delete_own(self.path)


def unload_alone(
    spark: SparkSession,
    warehouse: Warehouse,
    request: UnloadRequest,
    *,
    location: Callable[[str], str] = identity_location,
    counters: Counters | None = None,
    lease_seconds: float = LEASE_SECONDS,
    **options,
) -> UnloadResult:
    """:func:`unload`, but refused with :class:`TableBusy` while another run exports the same table.

    A refusal counts as one ``Invocation errors`` point. Runs of different tables go on side by side. The
    limit holds for callers that all use this function and the same lake root.
    """
    resolved = resolve_unload(request, options.get("today", utc_today))
    try:
        with TableLease(spark, location(resolved.lake_root), resolved.table, lease_seconds) as lease:
            started = dt.datetime.now(dt.timezone.utc)
            result = unload(spark, warehouse, request, location=location, counters=counters, **options)
            lease.check()
            return replace(result, started_at=started, finished_at=dt.datetime.now(dt.timezone.utc))
    except TableBusy:
        if counters is not None:
            counters.add("Invocation errors", resolved.table)
        raise
