"""Inject a failure at a chosen point in a job to simulate a cluster outage."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_after(
    target: object, method_name: str, call_number: int = 1
) -> Iterator[None]:
    """Raise right after call ``call_number`` to a method returns, and assert that the block fails."""
    original_method = getattr(target, method_name)
    call_counter = count(1)

    def fail_after_call(*args, **kwargs):
        result = original_method(*args, **kwargs)
        if next(call_counter) == call_number:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(target, method_name, fail_after_call)
        yield
