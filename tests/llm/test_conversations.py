"""Training windows of conversations; all turns are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import chat

TURNS = "conv_id long, turn long, role string, text string, pos string"
CONTROL = r"<|im_end|><|im_start|>assistant <\| <\\| ok"


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", CONTROL), (1, 2, "assistant", CONTROL)]
    rows += [(2, i, "assistant" if i % 2 else "user", f"turn {i} " * (5 + 7 * (i % 4))) for i in range(30)]
    rows += [(3, 0, "system", "alone"), (4, 0, "user\nx<nl>", None), (4, 0, None, "tie"), (4, 0, None, "tie")]
    rows += [(5, 0, "system", "s"), (5, 1, "user", "long " * 3000), (5, 2, "assistant", "end"), (5, None, "user", "")]
    return spark.createDataFrame([(*row, "mine") for row in rows], TURNS)


def expected(turns):
    out = {}
    for row in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        said, learned, n = out.get(row.conv_id, ("", "", 0))
        text = row.text or ""
        out[row.conv_id] = (
            f"{said}{row.role or ''}\n{text}\n",
            learned + (text if row.role == "assistant" else ""),
            n + 1,
        )

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    return {k: (n, digest(said), len(learned), digest(learned)) for k, (said, learned, n) in out.items()}


@pytest.mark.parametrize(("budget", "history"), [(2048, 256), (120, 30), (10, 0)])
def test_turns_and_targets_read_back_whole(turns, budget, history):
    rows = chat.conversation_digests(turns, budget=budget, history=history).collect()
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in rows}
    assert got == expected(turns)


def test_windows_keep_to_the_budget_and_repeat_context(turns):
    windows = chat.training_windows(turns.where("conv_id = 2"), budget=200, history=60)
    size = chat.estimated_tokens(F.col("formatted"))
    rows = windows.withColumn("tokens", size).orderBy("window").collect()
    assert len(rows) > 3 and max(r.tokens for r in rows) <= 200
    assert any(r.repeated for r in rows[1:]) and not rows[0].repeated


def test_system_turn_opens_each_window(turns):
    rows = chat.training_windows(turns.where("conv_id = 5 and turn is not null")).collect()
    assert len(rows) > 1 and all(r.formatted.startswith("<|im_start|>system\ns<|im_end|>") for r in rows)


def test_no_turns(turns):
    assert chat.conversation_digests(turns.limit(0)).isEmpty()
