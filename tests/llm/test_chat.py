from geopulse.llm.chat import preference_pairs

# Conversations made up for the test: pair, side, turn, role, text.
TURNS = [
    (1, True, 0, "user", "Hi"), (1, True, 1, "assistant", "Hello!"), (1, True, 2, "user", "Bye"), (1, True, 3, "assistant", "Ciao é"),
    (1, False, 1, "assistant", "Hello!"), (1, False, 0, "user", "Hi"), (1, False, 2, "user", "Bye"), (1, False, 3, "assistant", "No"),
    (2, True, 0, "user", None), (2, False, 0, "user", None), (2, False, 1, None, ""),
    (3, True, 0, "user", "only one side"), (4, None, 0, "user", "no side"),
    (None, True, None, "assistant", "a"), (None, False, None, "assistant", "b"),
]


def test_prompt_is_the_common_start(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "pair_id long, preferred boolean, turn int, role string, text string, prompt string")
    got = {r["pair_id"]: r for r in preference_pairs(turns).collect()}
    one = got[1]
    assert one["shared_turns"] == 3
    assert one["prompt"] == "<|user|>\nHi<|end|>\n<|assistant|>\nHello!<|end|>\n<|user|>\nBye<|end|>\n"
    assert one["chosen"] == "<|assistant|>\nCiao é<|end|>\n" and one["rejected"] == "<|assistant|>\nNo<|end|>\n"
    learned = lambda side, r: [r[side][a:b] for a, b in r[side + "_spans"]]
    assert learned("chosen", one) == ["Ciao é<|end|>\n"] and learned("rejected", one) == ["No<|end|>\n"]
    assert got[2]["shared_turns"] == 1 and got[2]["chosen"] == "" and got[2]["rejected"] == "<|unknown|>\n<|end|>\n"
    assert got[3]["shared_turns"] == 0 and got[3]["rejected"] == "" and got[3]["rejected_spans"] == []
    assert got[4]["chosen"] == "" and got[None]["shared_turns"] == 0
    assert preference_pairs(turns.limit(0)).isEmpty()
