"""Fault injection for simulating a job crash between two writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from heliofeed.warehouse.catalog import Table
from tests.test_loads import SimulatedCrash


@contextmanager
def stopped_before(method: str, table: str, occurrence: int = 1) -> Iterator[None]:
    """Crash before the table's nth ``insert`` or ``clear``; fail if the block never reaches it."""
    original_method = getattr(Table, method)
    call_counter = count(1)

    def write_or_crash(self: Table, *args, **kwargs) -> None:
        if self.name == table and next(call_counter) == occurrence:
            raise SimulatedCrash
        original_method(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, method, write_or_crash)
        yield
