"""Fault injection for simulating a job crash at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stop_at(target, method_name, when=lambda *args: True, after=False):
    """Inject a failure at the first method call matching ``when`` and assert that the block raises it.

    The failure is raised before the method runs, or just after it returns if ``after`` is true.
    """
    original = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(target, method_name, inject_failure), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
