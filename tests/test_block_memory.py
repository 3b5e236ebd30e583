"""Check that a process reuses allocated memory across blocks."""

import platform
import subprocess
import sys
from pathlib import Path

import pytest

PAGE_FAULT_SCRIPT = """
import resource
import numpy as np
from tripclock.models import binned

def tallies():
    for _ in range(200):
        arrays = [np.ones(50_000, np.int64) for _ in range(12)]
        yield arrays[0][:1].copy(), np.ones(1, np.int64), np.ones(1, np.int64)
        del arrays

before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
binned._totals(2, tallies())
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="other allocators keep memory by their own rules",
)
def test_memory_reuse_across_blocks_limits_page_faults():
    page_faults = subprocess.check_output(
        [sys.executable, "-c", PAGE_FAULT_SCRIPT], cwd=Path(__file__).parents[1]
    )
    assert int(page_faults) < 10_000
