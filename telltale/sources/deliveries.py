"""Output directories with atomic commits, so that interrupted or retried writes are safe.

A delivery is a single write to a new numbered subdirectory. It is committed once an empty marker
file of the same name exists in ``_log``. A delivery appends to the existing data, overwrites it, or
supersedes the most recent deliveries. Readers see the previous snapshot until the marker is
created. Concurrent writers are not supported.

Superseded deliveries are deleted only by the process that wrote them. Those left by earlier runs
are ignored by readers and stay on disk, subject to the owner's retention policy.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from telltale.plans.files import FileStore

# Idempotency key: a name or a streaming batch ID. IDs increase, so a committed batch implies all earlier ones.
Label = str | int
LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]*")

_written_in_this_run: set[str] = set()


@dataclass(frozen=True)
class Delivery:
    """A committed write that supersedes any earlier deliveries numbered ``since`` or higher."""

    number: int
    since: int
    label: Label
    attempt: str

    @classmethod
    def parse(cls, name: str) -> "Delivery":
        number, mode, label, attempt = name.split(".")
        since = {"append": number, "replace": 0}.get(mode, mode.removeprefix("from"))
        return cls(
            int(number),
            int(since),
            int(label[1:]) if label.startswith("@") else label,
            attempt,
        )

    @property
    def name(self) -> str:
        mode = {0: "replace", self.number: "append"}.get(
            self.since, f"from{self.since}"
        )
        label = f"@{self.label}" if isinstance(self.label, int) else self.label
        return f"{self.number:06d}.{mode}.{label}.{self.attempt}"


class DeliveryFolder:
    """A snapshot of a delivery directory taken when it is opened, plus this instance's own later writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileStore(spark, self.path)
        markers = (
            []
            if self._files.is_file(self.path)
            else self._files.names_in(f"{self.path}/_log")
        )
        self._log = sorted(
            map(Delivery.parse, markers), key=lambda delivery: delivery.number
        )

    @property
    def current(self) -> list[Delivery]:
        """The active (not superseded) deliveries, oldest first."""
        active: list[Delivery] = []
        for delivery in reversed(self._log):
            if not active or delivery.number < active[-1].since:
                active.append(delivery)
        return active[::-1]

    def has(self, label: Label) -> bool:
        """Return whether a delivery with this label has already been committed."""
        if isinstance(label, int):
            return any(
                isinstance(delivery.label, int) and delivery.label >= label
                for delivery in self._log
            )
        return bool(label) and any(delivery.label == label for delivery in self._log)

    def folder_of(self, delivery: Delivery) -> str:
        return f"{self.path}/{delivery.name}"

    def bytes_of(self, delivery: Delivery) -> int:
        return self._files.bytes_in(self.folder_of(delivery))

    def deliver(
        self,
        write_fn: Callable[[str], None],
        since: int | None = None,
        label: Label = "",
    ) -> None:
        """Call ``write_fn`` with a new directory and commit it, unless the label is already committed.

        The write supersedes deliveries numbered ``since`` or higher: pass 0 to overwrite or None to append.
        """
        if isinstance(label, str) and not LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if self.has(label):
            return
        previous = self.current
        number = self._log[-1].number + 1 if self._log else 0
        delivery = Delivery(
            number, number if since is None else since, label, uuid.uuid4().hex[:8]
        )
        write_fn(self.folder_of(delivery))
        self._files.create_empty(self._marker_of(delivery))
        self._log.append(delivery)
        _written_in_this_run.add(self.folder_of(delivery))
        # Retain the previous snapshot for in-flight readers.
        self._discard_own_except({*previous, delivery})

    def _marker_of(self, delivery: Delivery) -> str:
        return f"{self.path}/_log/{delivery.name}"

    def _discard_own_except(self, retained: set[Delivery]) -> None:
        for delivery in [
            d
            for d in self._log
            if d not in retained and self.folder_of(d) in _written_in_this_run
        ]:
            self._files.delete(self.folder_of(delivery))
            _written_in_this_run.remove(self.folder_of(delivery))
            if self._marker_is_spent(delivery):
                self._files.delete(self._marker_of(delivery))
                self._log.remove(delivery)

    def _marker_is_spent(self, superseded: Delivery) -> bool:
        return (
            self.has(superseded.label + 1)
            if isinstance(superseded.label, int)
            else not superseded.label
        )
