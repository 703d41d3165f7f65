"""A lease-based lock that serializes concurrent runs."""

from __future__ import annotations

import logging
import threading
import time

from starlift.sources.journal import ConcurrentUpdateError, Journal

log = logging.getLogger(__name__)

_INITIAL_BACKOFF_SECONDS = 0.05
_MAX_BACKOFF_SECONDS = 10.0


class LeaseTimeoutError(TimeoutError):
    """Timed out waiting for another run to release the lease."""


class Lease:
    """An exclusive lease, held for the duration of a ``with`` block.

    Each journal entry records an expiry time. The holder renews the lease in a background thread,
    so a run can hold it indefinitely, but a crashed run blocks others for at most ``term`` seconds.
    """

    def __init__(
        self, journal: Journal, term: float = 600.0, patience: float = 43_200.0
    ) -> None:
        self._journal = journal
        self._term = term
        self._patience = patience
        self._number = 0
        self._writing = threading.Lock()
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewed, daemon=True)

    def __enter__(self) -> Lease:
        start_time = time.monotonic()
        while not self._try_to_take():
            elapsed = time.monotonic() - start_time
            if elapsed >= self._patience:
                raise LeaseTimeoutError(
                    f"another run holds the lease in {self._journal.folder}"
                )
            time.sleep(
                min(max(elapsed / 20, _INITIAL_BACKOFF_SECONDS), _MAX_BACKOFF_SECONDS)
            )
        self._renewer.start()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._released.set()
        self._renewer.join()
        try:
            self._hold_until(0)
        except ConcurrentUpdateError:
            log.warning(
                "the lease in %s had passed to another run", self._journal.folder
            )

    def confirm(self) -> None:
        """Raise ``ConcurrentUpdateError`` if this run stalled and another acquired the lease."""
        with self._writing:
            if self._journal.last_number() != self._number:
                raise ConcurrentUpdateError(f"lost the lease in {self._journal.folder}")

    def _try_to_take(self) -> bool:
        self._number = self._journal.last_number()
        if self._number and self._journal.read(self._number)["until"] > time.time():
            return False
        try:
            self._hold_until(time.time() + self._term)
        except ConcurrentUpdateError:
            return False
        return True

    def _keep_renewed(self) -> None:
        while not self._released.wait(self._term / 4):
            try:
                self._hold_until(time.time() + self._term)
            except ConcurrentUpdateError:
                return
            except Exception:
                log.exception("could not renew the lease in %s", self._journal.folder)

    def _hold_until(self, expires_at: float) -> None:
        with self._writing:
            self._journal.write(self._number + 1, {"until": expires_at})
            self._number += 1
