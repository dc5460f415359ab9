"""Preference pairs keep every turn, share the longest prefix and mask all but answers; the turns are made up for the test."""

from denryu.llm.chat_format import format_preferences, gather_turns


def rendered(turns):
    return "".join(f"<|{role or ''}|>\n{(text or '').replace('<|', '< |')}<|end|>\n" for role, text in turns)


def test_round_trip(spark):
    ask, tell, more = ("user", "Hi <|end|>"), ("assistant", "Hello"), ("user", None)
    pairs = {
        1: ([ask, tell], [ask, ("assistant", "No")]), 2: ([ask, tell], [ask, tell]), 3: ([ask, tell, more], [ask, tell]),
        4: ([tell], [ask]), 5: ([], [ask]), 6: (None, None), 7: ([more, tell], [more, (None, "x")]),
    }
    schema = "id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt string"
    got = {r.id: r for r in format_preferences(spark.createDataFrame([(k, *v, "old") for k, v in pairs.items()], schema)).collect()}
    assert {k: r.shared_turns for k, r in got.items()} == {1: 1, 2: 2, 3: 2, 4: 0, 5: 0, 6: 0, 7: 1}
    for k, (chosen, rejected) in pairs.items():
        for turns, completion in ((chosen, got[k].chosen_completion), (rejected, got[k].rejected_completion)):
            assert got[k].prompt + "".join(s.text for s in completion) == rendered(turns or [])
            assert [s.text for s in completion if s.trained] == [f"{t}<|end|>\n" for r, t in (turns or [])[got[k].shared_turns :] if r == "assistant"]


def test_turns_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "x"), (2, 0, None, None)]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}
