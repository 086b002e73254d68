"""Fault injection helpers that crash a job just before or after a commit."""

from collections.abc import Callable
from threading import Lock
from unittest.mock import patch

from dinelink.sources.files import Folder

_CRASH_MESSAGE = "stopped on purpose"


class SimulatedCrash(Exception):
    pass


def crash_before_commit(table_path: str):
    """Return a context manager that injects a crash after a table's data is written, before its version is committed."""
    original_publish = Folder.publish_text

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        if folder.path == f"{table_path}/versions":
            raise SimulatedCrash(_CRASH_MESSAGE)
        original_publish(folder, name, text)

    return patch.object(Folder, "publish_text", publish_or_crash)


def run_with_crash_after_each_table(job: Callable[[], object]) -> int:
    """Retry `job` until it finishes, crashing it right after its first commit to each table. Return the crash count."""
    original_publish = Folder.publish_text
    crashed_paths = set()
    lock = Lock()

    def publish_then_crash(folder: Folder, name: str, text: str) -> None:
        original_publish(folder, name, text)
        with lock:
            if folder.path not in crashed_paths:
                crashed_paths.add(folder.path)
                raise SimulatedCrash(_CRASH_MESSAGE)

    with patch.object(Folder, "publish_text", publish_then_crash):
        while True:
            try:
                job()
                return len(crashed_paths)
            except Exception as exc:
                if _CRASH_MESSAGE not in str(exc):
                    raise
