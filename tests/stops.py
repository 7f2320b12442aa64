"""Failure injection for simulating a job crash during its writes."""

from contextlib import contextmanager
from pathlib import Path

import pytest

# Maps each path substring that triggers a failure to whether the write completes first.
_pending_failures = {}


def with_failure_injection(write_fn):
    """Wrap Spark's Parquet writer to raise the failures registered by ``stopped_while_writing``."""

    def wrapper(writer, path, *args, **kwargs):
        write_fn(writer, path, *args, **kwargs)
        for path_part, finished in list(_pending_failures.items()):
            if path_part in path:
                if not finished:
                    (Path(path) / "_SUCCESS").unlink(missing_ok=True)
                    next(Path(path).glob("part-*")).write_bytes(b"cut off")
                raise RuntimeError("simulated stop")

    return wrapper


@contextmanager
def stopped_while_writing(path_part, finished=False):
    """Fail the first write to a path containing ``path_part``, and assert that the block raises.

    The output is left partially written unless ``finished`` is true.
    """
    _pending_failures[path_part] = finished
    try:
        with pytest.raises(Exception, match="simulated stop"):
            yield
    finally:
        del _pending_failures[path_part]
