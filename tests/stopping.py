"""Fault injection for the worst-case job failure: after a batch is written but before its commit marker."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from starmart.sinks import keyed


@contextmanager
def stopped_before_finishing(write: int) -> Iterator[None]:
    """Fail the ``write``-th keyed table write (1-based) just before it commits, and expect the block to raise."""
    create_marker = keyed.create_marker
    write_counter = count(1)

    def create_marker_or_fail(spark, location):
        if next(write_counter) == write:
            raise RuntimeError("stopped by the test")
        create_marker(spark, location)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(keyed, "create_marker", create_marker_or_fail)
        yield
