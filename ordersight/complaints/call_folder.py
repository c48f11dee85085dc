"""Checkpoints for paid classifier calls and a distributed semaphore to limit them, both on shared storage.

Tasks access the storage through PyArrow, since Spark's own file systems are unavailable to Python workers. No renames
or locks are required, only list-after-write consistency.
"""

import hashlib
import json
import random
import sys
import threading
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

RECEIPTS, CLOSED = "receipts", "closed"
# A lease that is not renewed within this time expires, and its task is presumed lost. Clock skew must be well below it.
LEASE_SECONDS = 30.0

_SHORTEST_WAIT, _LONGEST_WAIT = 0.02, 2.0

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CallCheckpointStore:
    """Checkpoint store at a fully qualified path. Raises ``ValueError`` or ``OSError`` if PyArrow cannot access it."""

    def __init__(self, path: str):
        self._files, self._root = FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://", 1), safe="/:@")
        )

    def is_closed(self) -> bool:
        """Return whether a later run has taken over the checkpoints, so further paid calls would be wasted."""
        return (
            self._files.get_file_info(f"{self._root}/{CLOSED}").type
            != FileType.NotFound
        )

    def receipt(self, order_ids: Sequence[str]) -> dict | None:
        """Return the checkpoint for a batch, or None if it is missing or partially written."""
        try:
            with self._files.open_input_stream(self._receipt_path(order_ids)) as stream:
                return json.loads(stream.read())
        except (FileNotFoundError, json.JSONDecodeError):
            return None

    def save(self, order_ids: Sequence[str], result: dict) -> None:
        """Checkpoint the result of a batch as a single line of JSON."""
        self._write(self._receipt_path(order_ids), json.dumps(result))

    @contextmanager
    def permit(self, limit: int) -> Iterator[None]:
        """Acquire a semaphore permit, blocking until fewer than ``limit`` tasks hold one.

        A task writes its lease file and then counts the active leases, so if too many tasks race, the last writer
        sees them all and backs off. Only running tasks hold leases, so waiting tasks cannot deadlock.
        """
        lease_path = f"{self._root}/permits/{uuid.uuid4().hex}"
        backoff = _SHORTEST_WAIT
        while not self._try_to_enter(lease_path, limit):
            time.sleep(random.SystemRandom().uniform(0, backoff))
            backoff = min(1.5 * backoff, _LONGEST_WAIT)
        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(LEASE_SECONDS / 6):
                self._write(lease_path, "")

        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()
            self._files.delete_file(lease_path)

    def _try_to_enter(self, lease_path: str, limit: int) -> bool:
        if self._n_tickets() >= limit:
            return False
        self._write(lease_path, "")
        if self._n_tickets() <= limit:
            return True
        self._files.delete_file(lease_path)
        return False

    def _n_tickets(self) -> int:
        """Count unexpired leases, retrying if the listing fails because a lease file was concurrently deleted."""
        while True:
            with suppress(FileNotFoundError):
                leases = self._files.get_file_info(
                    FileSelector(f"{self._root}/permits", allow_not_found=True)
                )
                return sum(
                    lease.is_file
                    and lease.mtime.timestamp() > time.time() - LEASE_SECONDS
                    for lease in leases
                )

    def _receipt_path(self, order_ids: Sequence[str]) -> str:
        return f"{self._root}/{RECEIPTS}/{hashlib.sha256(json.dumps(order_ids).encode()).hexdigest()}.json"

    def _write(self, path: str, content: str) -> None:
        self._files.create_dir(path.rpartition("/")[0])
        with self._files.open_output_stream(path) as stream:
            stream.write(content.encode())
