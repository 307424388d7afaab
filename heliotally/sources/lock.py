"""Lease-based locking that allows only one writer per table at a time."""

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TYPE_CHECKING

from heliotally.sources.files import Location

if TYPE_CHECKING:
    from heliotally.sources.tables import Table

LEASE_S = 300.0
_RENEWAL_INTERVAL_S = 2.0
_POLL_INTERVAL_S = 0.25
_REVOKED_SUFFIX = ".revoked"


class TableBusyError(RuntimeError):
    """Another job is writing to the table."""


class LeaseLostError(RuntimeError):
    """The job is no longer guaranteed exclusive write access to the table."""


class _Lease:
    """An empty lease file renewed by a heartbeat thread. The file name encodes its TTL."""

    def __init__(self, table: "Table", lease_s: float) -> None:
        self._folder = Location(table.spark, table.lease_folder)
        self._lease_s = lease_s
        self._name = f"{uuid.uuid4().hex}-{lease_s}"
        self._file = self._folder / self._name
        self._stopped = threading.Event()
        self._renewal = threading.Thread(target=self._renew, daemon=True)
        self._failure: Exception | None = None
        self._file.touch()
        self._renewal.start()

    def _renew(self) -> None:
        try:
            while not self._stopped.wait(min(self._lease_s / 4, _RENEWAL_INTERVAL_S)):
                self._file.touch()
        except Exception as error:
            self._failure = error

    def outlast_others(self) -> None:
        """Wait until all other leases are released or expired. Raise if one is renewed."""
        initial_mtimes: dict[str, float] = {}
        while True:
            self._file.touch()
            mtimes = self._folder.modification_times()
            now, can_acquire = mtimes.pop(self._name), True
            for name, renewed_at in mtimes.items():
                if name.endswith(_REVOKED_SUFFIX):
                    continue
                if renewed_at > initial_mtimes.setdefault(name, renewed_at):
                    raise TableBusyError(
                        f"another job holds a claim in {self._folder.uri()}"
                    )
                if now - renewed_at < float(name.partition("-")[2] or self._lease_s):
                    can_acquire = False
                elif name + _REVOKED_SUFFIX not in mtimes:
                    # The holder may only be stalled, so revoke its lease and check again.
                    (self._folder / (name + _REVOKED_SUFFIX)).touch()
                    can_acquire = False
            if can_acquire:
                return
            time.sleep(_POLL_INTERVAL_S)

    def confirm(self) -> None:
        if self._failure:
            raise LeaseLostError("the claim could not be renewed") from self._failure
        self._file.touch()
        if (self._folder / (self._name + _REVOKED_SUFFIX)).exists():
            raise LeaseLostError("the claim lapsed and another job has taken over")

    def abandon(self) -> None:
        self._stopped.set()
        self._renewal.join()

    def withdraw(self) -> None:
        self.abandon()
        self._file.remove_file()


_held_leases: ContextVar[tuple[_Lease, ...]] = ContextVar("held", default=())


def check_leases() -> None:
    """Raise ``LeaseLostError`` if any lease held in the current context is no longer valid."""
    for lease in _held_leases.get():
        lease.confirm()


@contextmanager
def single_writer(table: "Table", lease_s: float | None = None) -> Iterator[None]:
    """Hold the table's write lease for the duration of the block, or raise ``TableBusyError``.

    A job first creates a lease file in the table's ``lease_folder`` and then checks for others.
    If two jobs race, at least one sees the other, so this needs no atomic create and works on
    object stores. A killed job's lease expires after ``lease_s`` seconds on the file system's
    clock, and the next job waits until then. Every write validates the lease first.

    A job that is interrupted (e.g. by ``KeyboardInterrupt`` or ``SystemExit``) may still have
    tasks writing, so its lease is also left to expire instead of being released.
    """
    lease = _Lease(table, lease_s or table.lease_s)
    token = _held_leases.set((*_held_leases.get(), lease))
    try:
        lease.outlast_others()
        yield
    except Exception:
        lease.withdraw()
        raise
    else:
        lease.withdraw()
    finally:
        lease.abandon()
        _held_leases.reset(token)
