"""Fault injection for failing a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from spokehouse.model.table import Table
from spokehouse.sources.store import Store

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping_at(method: str, table: Table, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the store stages or publishes the table, and expect the block to raise."""
    original_method = getattr(Store, method)

    def inject_failure(store, *args, **kwargs):
        if not any(
            getattr(arg, "table", None) is table or arg is table for arg in args
        ):
            return original_method(store, *args, **kwargs)
        if after:
            original_method(store, *args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Store, method, inject_failure)
        yield
