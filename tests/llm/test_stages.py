"""What finished tasks leave behind in a Python worker."""

from __future__ import annotations

import re
from pathlib import Path

from marketlake.llm.stages import frugal


def _held_mb() -> int:
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) >> 10


def test_a_finished_task_gives_freed_memory_back():
    kept = []

    def work(batches):
        for batch in batches:
            blocks = [b"x" * size for size in [5000] * 40_000]
            kept.extend(blocks[::400])  # stay in use among the freed ones
            yield batch, _held_mb()
            del blocks

    before = _held_mb()
    [(batch, most)] = frugal(work)(iter(["batch"]))
    assert batch == "batch" and most - before > 150
    assert _held_mb() - before < 50
