"""Fault injection for failing a job between a write and its commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from hoodscope.sources.filesystem import Location


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Fail the ``number``-th keyed table commit after its rows are written, and assert that the block raises."""
    create_text = Location.create_text
    commit_counter = count(1)

    def create_text_or_fail(location: Location, text: str) -> None:
        if next(commit_counter) == number:
            raise OSError("stopped by the test")
        create_text(location, text)

    with patch.object(Location, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
