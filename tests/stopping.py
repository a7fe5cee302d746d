"""Fault injection for simulating a process crash partway through a job."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from fleetlens.sources import files, versioned


@contextmanager
def stopped_while_writing(fragment: str):
    """Inject and expect a crash between write and commit of a version with `fragment` in its path."""

    def write_then_fail(df, uri, *args, **kwargs):
        files.write_table(df, uri, *args, **kwargs)
        if fragment in uri:
            Path(uri, "_SUCCESS").unlink()
            raise RuntimeError("stopped on purpose")

    with patch.object(versioned, "write_table", write_then_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
