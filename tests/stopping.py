"""Fault injection helpers that simulate a job crashing between writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from probelake.sources.filesystem import Folder


class Stopped(Exception):
    """Raised to simulate a crash before a write is committed."""


@contextmanager
def stop_once_per_write() -> Iterator[None]:
    """Raise `Stopped` on the first attempt at each write, after staging its data but before committing it."""
    original_rename = Folder.rename
    attempted_uris = set()

    def rename_or_fail(staging: Folder, destination: Folder) -> None:
        if destination.uri not in attempted_uris:
            attempted_uris.add(destination.uri)
            raise Stopped(destination.uri)
        original_rename(staging, destination)

    with patch.object(Folder, "rename", rename_or_fail):
        yield


def retry(step: Callable[[], object]) -> int:
    """Retry a step on injected failures until it succeeds, and return the number of failures."""
    for failure_count in range(20):
        try:
            step()
            return failure_count
        except (Stopped, StreamingQueryException) as error:
            if not isinstance(error, Stopped) and Stopped.__name__ not in str(error):
                raise
    raise AssertionError("the step makes new writes without end")
