"""Lets a stream pick up changes to its static tables without reprocessing its source.

Running counts depend on the static tables: a review must be retracted from the same month and sellers it was added
to. The copies of those tables and all derived aggregates therefore share one folder, a *generation*. If the files have
changed at startup, a new generation is computed from the stream's saved state for committed batches. The checkpoint
and state store are shared across generations, so an interrupted batch is replayed against the new generation.
"""

from collections.abc import Callable

from ordersight.sources.marketplace import Marketplace
from ordersight.sources.storage import (
    list_committed_folders,
    is_committed,
    mark_committed,
    scratch_scope,
)
from ordersight.streaming.micro_batches import count_committed_batches


class JobGeneration:
    """The generation of the streaming job in ``folder`` that matches the current files of its static ``tables``.

    Only the latest generation is ever resumed, because older ones have missed batches. They are left in place and may
    be deleted once nothing reads them. A generation's name identifies all of its inputs, so partial output from an
    interrupted recomputation is reused only when the inputs are the same.
    """

    def __init__(self, market: Marketplace, folder: str, *tables: str):
        self._spark = market.spark
        parent = f"{folder}/editions"
        fingerprint = market.stamp(*tables)
        self._version = count_committed_batches(self._spark, folder)
        name = max(list_committed_folders(self._spark, parent), default="0")
        if not name.endswith(fingerprint):
            generation_id = int(name.partition("-")[0]) + 1
            name = f"{generation_id:06d}-{self._version}-{fingerprint}"
        self.path = f"{parent}/{name}"

    def ensure_counted(self, recompute: Callable[[int], None]) -> None:
        """If the generation is new, call ``recompute`` to write its tables at the last committed batch's version."""
        if not is_committed(self._spark, self.path):
            with scratch_scope(self._spark):
                recompute(self._version)
            mark_committed(self._spark, self.path)
