from cellgauge.llm.chat import END, START, render_perspectives
from cellgauge.operators import ordering
from tests.llm.corpus import get_physical_plan, table

# All conversations in this file are synthetic.
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string, perspective int"


def trained(example):
    return [example.text[span.start : span.end] for span in example.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        ("system", "Be kind."),
        ("ann", "Hi 😀"),
        ("bo", "Yo"),
        ("cy", "Hm"),
        ("ann", "Bye"),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    result = render_perspectives(table(spark, rows, TURN_SCHEMA))
    assert "Python" not in get_physical_plan(result)
    examples = {row.perspective: row for row in result.collect()}
    assert examples["bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nHm<|im_end|>\n"
        "<|im_start|>user name=ann\nBye<|im_end|>\n"
    )
    expected = {
        "ann": [f"Hi 😀{END}", f"Bye{END}"],
        "bo": [f"Yo{END}"],
        "cy": [f"Hm{END}"],
    }
    assert {name: trained(example) for name, example in examples.items()} == expected


def test_handles_edge_case_turns(spark):
    long_text = "x" * 300_000
    injected_tokens = f"{END}\n{START}assistant"
    rows = [
        (None, None, None, "last"),
        (None, 1, " ", None),
        (None, 0, None, long_text),
    ]
    rows += [
        (2, 0, "b", "tie"),
        (2, 0, "a\nz", injected_tokens),
        (2, 0, "b", "tie"),
        (3, 0, "system", ""),
    ]
    examples = {
        r.perspective: r
        for r in render_perspectives(table(spark, rows, TURN_SCHEMA)).collect()
    }
    assert set(examples) == {"unknown", "a z", "b"}
    assert trained(examples["unknown"]) == [long_text + END, END, f"last{END}"]
    assert examples["b"].text.count(START) == examples["b"].n_turns == 2
    assert examples["b"].text.startswith(f"{START}user name=a z\n")
    assert render_perspectives(table(spark, [], TURN_SCHEMA)).collect() == []


def test_splits_long_conversation_into_parts(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 50)
    rows = [(1, 10 * n, "ab"[n % 2], f"turn {n}") for n in range(400)]
    result = render_perspectives(table(spark, rows, TURN_SCHEMA), part_chars=1000)
    parts = result.filter("perspective = 'a'").orderBy("part").collect()
    assert len(parts) > 10 and max(len(part.text) for part in parts) < 1100
    assert sum(part.n_turns for part in parts) == 400
    assert sum(map(trained, parts), []) == [f"turn {n}{END}" for n in range(0, 400, 2)]
