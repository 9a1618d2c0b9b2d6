"""Fault injection for simulating an application crash at a chosen step of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stop_at(
    owner: object, step: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure into `owner.step` and assert that the block raises it.

    The failure occurs just before invocation number `call` (1-based), or just after it if `after` is true.
    """
    original = getattr(owner, step)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, step, inject_failure)
        yield
