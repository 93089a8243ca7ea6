"""Fault injection for simulating a job crash at a chosen step."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopping_at(owner, step: str):
    """Patch ``owner.step`` to raise, and assert that the block fails with that error."""
    with patch.object(owner, step, side_effect=RuntimeError("stopped for the test")):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
