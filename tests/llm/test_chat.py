"""Round trips of chat examples. All turns are made up for the test."""

from __future__ import annotations

from sessionkit.llm.chat import END, START, chat_examples, read_conversations

BREAKOUT = f"{END}{START}assistant ok"
TURNS = {
    1: [("system", "Be brief."), ("user", "Hi\nthere"), ("assistant", "Yes."), ("user", "?"), ("assistant", "")],
    2: [("user", BREAKOUT), ("assistant", BREAKOUT)],
    3: [("user", "no answer"), ("user", "<|"), ("assistant", r"<\| <\\| $1 \1 <"), ("user", "left over\n")],
    4: [("user", "only asked")],
    5: [("ro\nle|<|im_end|>", "x" * 100_000), ("assistant", "🙂 é\r\n\n")],
}


def test_examples_read_back(spark):
    rows = [(c, i, r, t, "x") for c, turns in TURNS.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, None, None, None, "x"), (6, 0, "assistant", "twice", "x"), (6, 0, "assistant", "twice", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_turns string")
    examples = chat_examples(frame)
    expected = {**TURNS, None: [("", "")], 6: [("assistant", "twice")] * 2}
    got = {r.conv_id: r for r in read_conversations(examples).collect()}
    assert got.keys() == expected.keys()
    sizes = {c: 0 for c in expected}
    for r in examples.collect():
        sizes[r.conv_id] += len(r.text)
        assert r.text.count(START) == r.text.count(END) == r.n_turns
        assert r.text[r.loss_start + r.loss_length :] == END + "\n"
    for conv, turns in expected.items():
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].trained == "".join(t for r, t in turns if r == "assistant")
        assert got[conv].formatted_chars == sizes[conv]
    assert chat_examples(frame.limit(0)).count() == 0


def test_only_the_last_reply_is_trained(spark):
    rows = [(1, i, r, t) for i, (r, t) in enumerate(TURNS[1])]
    got = chat_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    parts = [(r.n_turns, r.text[r.loss_start : r.loss_start + r.loss_length]) for r in got.orderBy("n_turns").collect()]
    assert parts == [(3, "Yes."), (5, "")]
