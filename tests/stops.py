"""Fault injection helpers that simulate a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ambulytics.sources import releases

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stop_after_writing(table: str) -> Iterator[None]:
    """Inject and expect a failure after the table is written but before its release is published."""
    original_append = releases.Release.append

    def append_and_fail(release, name, *args, **kwargs):
        result = original_append(release, name, *args, **kwargs)
        if name == table:
            raise InterruptedError(_INJECTED_FAILURE_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(releases.Release, "append", append_and_fail)
        yield


@contextmanager
def stop_at_publishing(after: bool) -> Iterator[None]:
    """Inject and expect a failure just before or after the block's first release is published."""
    original_claim = releases.claim

    def failing_claim(*args):
        if after:
            original_claim(*args)
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(releases, "claim", failing_claim)
        yield
