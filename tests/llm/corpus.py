"""Small synthetic corpora and helpers for the tests."""

import random
import re
import subprocess
import sys
from pathlib import Path

from tests.support import make_df

# Nulls, blanks, unusual whitespace, multi-byte characters, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (4, "one"),
    (4, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
    (
        -5,
        "  Größe zählt   nicht,\r\n\r\nعربي 漢字 😀😀 it's 12345 é \x00 \x1c\x85 end  ",
    ),
    (6, "<|endoftext|> <|startoftext|>x ΟΔΟΣ İstanbul"),
    (2**62, "x" * 5000),
]


def make_documents(spark, rows, num_partitions=3):
    return make_df(spark, rows, "doc_id long, text string").repartition(num_partitions)


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def replace_random_words(words, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words and return the joined text."""
    rng = random.Random(seed)
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(edited_words)


def measure_peak_memory_increase_mb(setup_code, measured_code):
    """Run ``setup_code`` in a subprocess and return the peak RSS increase from ``measured_code``, in MB."""
    peak_rss_expr = (
        "int(open('/proc/self/status').read().split('VmHWM:')[1].split()[0])"
    )
    script = f"{setup_code}\nbefore = {peak_rss_expr}\n{measured_code}\nprint(({peak_rss_expr} - before) / 1024)"
    return float(
        subprocess.check_output(
            [sys.executable, "-c", script], cwd=Path(__file__).parents[2]
        )
    )
