"""Helpers for whole text columns."""

import os
import subprocess
import sys

WORK = """
import pyarrow as pa
from veritab.llm.texts import WORD_BYTES, slices, split_words

def resident():
    return int(open("/proc/self/statm").read().split()[1]) * 4096

texts = pa.array([f"some words of text {i} " * 150 for i in range(8000)])
split_words(texts.slice(0, 9), WORD_BYTES)
pa.default_memory_pool().release_unused()
before = resident()
for part in slices(texts):
    split_words(part, WORD_BYTES)
print(resident() - before)
"""


def test_parts_of_a_column_leave_no_memory_behind():
    """A process of its own, as other tests' free memory would hide what is kept."""
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    kept = int(subprocess.run([sys.executable, "-c", WORK], env=env, capture_output=True, text=True, check=True).stdout)
    assert kept < 16 << 20
