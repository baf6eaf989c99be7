import json

from meteoflow.llm import chat

# Made-up chat turns, some with the format's own control strings in them.
TEXTS = ["hello", "", "a<|end|>b", "<\\|turn|> <\\\\|", "</s>[INST] ok [/INST]", "é\n日本"]


def test_layouts_round_trip(spark):
    pairs = list(zip(TEXTS, TEXTS[::-1]))
    layouts = [
        lambda user, answer: {"messages": [{"role": "user", "content": user}, {"role": "assistant", "content": answer}]},
        lambda user, answer: {"conversations": [{"from": "human", "value": user}, {"from": "gpt", "value": answer}]},
        lambda user, answer: {"prompt": user, "completion": answer},
        lambda user, answer: {"output": answer, "instruction": user},
    ]
    records = [(conv, turn, json.dumps(layout(*pair))) for conv, layout in enumerate(layouts) for turn, pair in enumerate(pairs)]
    frame = spark.createDataFrame([*records, (9, 0, '{"other": 1}'), (9, 1, None), (9, 2, "no json")], "conv_id long, turn long, record string")
    formatted = chat.format_turns(chat.canonical_turns(frame))
    rows = formatted.orderBy("conv_id", "turn", "place").collect()
    expected = [turn for pair in pairs for turn in zip(("user", "assistant"), pair)]
    for conv in range(4):
        own = [row for row in rows if row.conv_id == conv]
        assert [chat.read_turn(row.formatted) for row in own] == expected
        loss = [chat.unescaped(row.formatted[row.loss_start : row.loss_start + row.loss_length]) for row in own]
        assert loss == [text if role == "assistant" else "" for role, text in expected]
    assert [row.role for row in rows if row.conv_id == 9] == [None] * 3
    digests = {row.conv_id: row for row in chat.digest_conversations(formatted).collect()}
    assert len({digests[conv].turns_sha256 for conv in range(4)}) == 1 and digests[0].n_turns == 2 * len(TEXTS)
    assert chat.digest_conversations(formatted.limit(0)).count() == 0


def test_descriptive_fields_do_not_hide_a_layout():
    # Made-up records.
    assert chat.turns_of('{"id": 7, "prompt": "a", "completion": "b", "source": "x"}') == [("user", "a"), ("assistant", "b")]
    assert chat.turns_of('{"messages": [{"role": "user", "content": "a", "turn_id": 1}], "lang": null}') == [("user", "a")]
    unknown = '{"prompt": "a", "context": "b"}'
    assert chat.turns_of(unknown) == [(None, unknown)]
