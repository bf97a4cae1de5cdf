import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedlake.llm.chat import CONTROLS, chat_digests, escape, final_messages, format_chats, read_turns, unescape

EVENTS = "conv_id bigint, seq bigint, message bigint, role string, kind string, text string"


def test_escaping_is_reversible(spark):
    rng = random.Random(1)
    parts = [*CONTROLS, "\\", "<", "[", "<\\", "s>", "/INST]", "x", "\n", "$1", "é", "|>", "turn"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("safe", escape(F.col("text")))
    for r in frame.withColumn("back", unescape(F.col("safe"))).collect():
        assert r.back == r.text and not any(c in r.safe for c in CONTROLS)


def test_events_fold_into_messages(spark):
    # Made-up chat events.
    log = [
        (1, 1, 10, "user", "delta", "Helo"),
        (1, 2, 11, "assistant", "delta", "Fi"),
        (1, 3, 11, "assistant", "delta", "rst"),
        (1, 4, 10, "user", "edit", "Hello"),
        (1, 5, 11, "assistant", "regenerate", None),
        (1, 6, 11, "assistant", "delta", "Sec"),
        (1, 7, 11, None, "delta", "ond"),
        (1, 8, 10, "user", "delta", "!"),
        (1, 9, 12, "user", "typing", "..."),
        (None, 1, None, None, "delta", None),
    ]
    events = spark.createDataFrame(log, EVENTS).repartition(3)
    assert sorted(map(tuple, final_messages(events).collect()), key=str) == [
        (1, 1, "user", "Hello!"),
        (1, 2, "assistant", "Second"),
        (None, 1, None, ""),
    ]


def test_repeated_and_tied_events(spark):
    # Made-up chat events: some come twice, and two different ones have the same number.
    log = [(1, 1, 1, "user", "delta", "Hel"), (1, 2, 1, "user", "delta", "lo"), (1, 2, 1, "user", "delta", "lo"), (1, 3, 1, "user", "delta", "lo")]
    log += [(1, 4, 2, "user", "edit", "b")] * 2 + [(1, 5, 2, "user", "delta", "d"), (1, 5, 2, "user", "delta", "c")]
    found = final_messages(spark.createDataFrame(log, EVENTS).repartition(3)).collect()
    assert sorted((r.place, r.text) for r in found) == [(1, "Hellolo"), (4, "bcd")]


def test_round_trip_and_digests(spark):
    rng = random.Random(2)
    parts = [*CONTROLS, "word ", "\n", "\\", "<", "["]
    text = lambda: "".join(rng.choice(parts) for _ in range(rng.randint(0, 6)))
    chats = {c: [(rng.choice(["user", "assistant", "system", "<s>"]), text()) for _ in range(rng.randint(1, 30))] for c in range(40)}
    rows = [(c, i, i, role, "delta", t) for c, turns in chats.items() for i, (role, t) in enumerate(turns)]
    events = spark.createDataFrame(rows, EVENTS).repartition(4)
    formatted = format_chats(final_messages(events)).select("conv_id", read_turns(F.array_join("segments.text", "")).alias("turns"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.collect()} == chats
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in chat_digests(events).collect():
        learned = "".join(t for role, t in chats[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(chats[r.conv_id]), len(learned), digest(learned))
        assert r.turns_sha256 == digest("".join(f"{role}\n{t}\n" for role, t in chats[r.conv_id]))


def test_no_python_in_the_plan(spark, capsys):
    chat_digests(spark.createDataFrame([], EVENTS).where("conv_id > 0")).explain()
    assert not any(x in capsys.readouterr().out for x in ("Python", "Arrow", "Pandas"))
    assert chat_digests(spark.createDataFrame([], EVENTS)).count() == 0


@pytest.mark.parametrize("control", CONTROLS)
def test_control_strings_have_one_opening_bracket(control):
    assert control[0] in "<[" and not set(control[1:]) & set("<[")
