"""Attach the name of the failing stage to job errors."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when a job fails in ``stage``. Output from earlier stages is preserved, and a rerun is safe."""

    def __init__(self, stage_name: str, cause: Exception):
        super().__init__(f"Stage '{stage_name}' failed: {cause}")
        self.stage = stage_name


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Wrap any exception raised inside the block in a ``StageError`` with this stage name."""
    log.info("Starting stage %s", name)
    try:
        yield
    except Exception as error:
        raise StageError(name, error) from error
