"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping(
    owner: object, function: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash before or after the given call to `function` and assert that the block raises."""
    original = getattr(owner, function)
    call_counter = count(1)

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, function, crashing_wrapper)
        yield
