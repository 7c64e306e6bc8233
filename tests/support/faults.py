"""Fault injection for simulating a job crash at a specific call."""

from contextlib import contextmanager
from unittest.mock import patch


class InjectedFailure(Exception):
    """Raised to simulate a failure in a test."""


@contextmanager
def stop_in(owner, name: str, after: bool = False, when=lambda *args: True):
    """Patch a function so calls matching ``when`` raise ``InjectedFailure``, before or after executing."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure(f"stopped in {name}")

    with patch.object(owner, name, inject_failure):
        yield
