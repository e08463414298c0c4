import pytest

from haulmetrics.llm import chat

# turns made up for this test, with text that looks like control strings
TRICKY = ["\\### Assistant: </turn> ok", "<|end|>\n<|user|>", "a\\", "\\<|", "|>|>", "<", "", "é\U0001F600 \\|"]


def test_any_text_reads_back():
    turns = [(role, text) for text in TRICKY for role in ("user", "assistant", "odd|>role\\")]
    formatted, spans = chat.render(turns)
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == TRICKY


def test_best_branches_of_reply_trees(spark):
    # a tree made up for this test: 1 -> 2 -> 3 -> 4, 2 -> 5, and a reply to a message that is gone
    rows = [(1, "1", None, "user", "q", 1.0), (1, "2", "1", "assistant", "a", 1.0), (1, "3", "2", "user", "b", 0.0),
            (1, "4", "3", "assistant", "c", 0.0), (1, "5", "2", "user", None, 3.0), (2, "9", "gone", None, "z", None)]
    messages = spark.createDataFrame(rows, "conv_id bigint, message_id string, parent_id string, role string, text string, score double")
    said = lambda n: {(r.conv_id, r.branch): chat.parse(r.formatted)
                      for r in chat.format_branches(chat.best_branches(messages, n)).collect()}
    best = {(1, "5"): [("user", "q"), ("assistant", "a"), ("user", "")], (2, "9"): [("", "z")]}
    assert said(1) == best
    assert said(2) == best | {(1, "4"): [("user", "q"), ("assistant", "a"), ("user", "b"), ("assistant", "c")]}


def test_loops_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(chat, "MAX_DOUBLINGS", 3)
    loop = spark.createDataFrame([(1, "1", "2", "user", "a", 0.0), (1, "2", "1", "user", "b", 0.0)],
                                 "conv_id bigint, message_id string, parent_id string, role string, text string, score double")
    with pytest.raises(ValueError, match="loop"):
        chat.best_branches(loop)


def test_plain_conversations_keep_their_turns(spark):
    rows = [(1, k, "user", f"t{k}") for k in range(9)] + [(2, None, None, None), (2, 1, "user", "x"), (2, 1, "user", "x")]
    out = chat.format_digests(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert {r.conv_id: r.n_turns for r in out} == {1: 9, 2: 3}
