from __future__ import annotations

import pickle
import subprocess
import sys

from platequant.llm.broadcasts import PickleByValue
from platequant.llm.unigram_trie import UnigramModel

WORKER_SCRIPT = """
import pickle, pyarrow, sys
sys.modules["platequant"] = None
cuts = pickle.load(sys.stdin.buffer).best_cuts(pyarrow.array(["aa"]))
print((cuts.counts.item(), cuts.scores.item()))
"""


def test_broadcast_value_works_when_package_is_not_importable():
    payload = pickle.dumps(PickleByValue(UnigramModel({"a": -1.0})))
    assert (
        subprocess.check_output(
            [sys.executable, "-c", WORKER_SCRIPT], input=payload
        ).strip()
        == b"(2, -2.0)"
    )
