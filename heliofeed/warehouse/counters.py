"""Allocation of non-overlapping ID ranges to concurrent jobs."""

import random
import time
import uuid

from heliofeed.warehouse.catalog import Warehouse

_RETRY_DELAY_SECONDS = 0.2


class RangeAllocator:
    """Reserves ID ranges using ``<last>_<first>_<owner>`` markers in a warehouse directory.

    A job writes its marker first and then checks for conflicts. If two jobs claim overlapping
    ranges, at least one sees the other and retries. This needs no lock, only a file system with
    list-after-write consistency. A conflict or crash can leave gaps, but never duplicate IDs.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._name = name

    def highest(self) -> int | None:
        """Return the highest ID that has been reserved or skipped, if any."""
        return max((last for _, last in self._ranges().values()), default=None)

    def advance(self, high_water_mark: int) -> None:
        """Ensure that all later reservations start above ``high_water_mark``."""
        self._warehouse.mark(self._name, f"{high_water_mark}_")

    def reserve(self, count: int = 1, above: int = 0) -> range:
        """Reserve the next ``count`` IDs exclusively for the caller."""
        while True:
            max_id = self.highest()
            first = (above if max_id is None else max(max_id, above)) + 1
            id_range = range(first, first + count)
            if not id_range or self._claim(id_range):
                return id_range
            time.sleep(random.uniform(0, _RETRY_DELAY_SECONDS))

    def _claim(self, id_range: range) -> bool:
        own_marker = f"{id_range[-1]}_{id_range[0]}_{uuid.uuid4().hex}"
        self._warehouse.mark(self._name, own_marker)
        other_ranges = (
            bounds for marker, bounds in self._ranges().items() if marker != own_marker
        )
        return all(
            last < id_range[0] or first > id_range[-1] for first, last in other_ranges
        )

    def _ranges(self) -> dict[str, tuple[int, int]]:
        marker_parts = {
            marker: marker.split("_") for marker in self._warehouse.entries(self._name)
        }
        return {
            marker: (int(first or 0), int(last))
            for marker, (last, first, *_) in marker_parts.items()
        }
