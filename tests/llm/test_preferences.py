"""Test preference pair formatting against a reference renderer. All chat turns are synthetic."""

import os
import random
import re
from collections import defaultdict
from itertools import accumulate

import pytest

from newsloom.llm.preferences import ChatTemplate, format_preferences, merge_parts
from tests.llm.rows import TURNS_SCHEMA, prose, table
from tests.support import collect_rows


def format_preference_rows(spark, chosen, rejected, **options):
    result = format_preferences(
        table(spark, chosen, TURNS_SCHEMA),
        table(spark, rejected, TURNS_SCHEMA),
        **options,
    )
    return collect_rows(result.orderBy("conv_id", "part"))


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_loss_mask_texts(rows, side):
    return [
        row[side][span["start"] : span["end"]]
        for row in rows
        for span in row[f"{side}_mask"]
    ]


@pytest.mark.parametrize("turns_per_row", [1024, 3])
def test_random_pairs_match_reference(spark, turns_per_row):
    rng = random.Random(0)

    def make_turns(max_turns):
        roles = ["user", "assistant"]
        texts = ["Hi", "Olá \U0001f600", ""]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    pairs = {
        n: (prefix + make_turns(4), prefix + make_turns(4))
        for n in range(150)
        for prefix in [make_turns(500 if n == 7 else 7)]
    }
    sides = [
        [
            (n, i, *turn)
            for n, pair in pairs.items()
            for i, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    parts = defaultdict(list)
    for row in format_preference_rows(
        spark,
        *[rng.sample(rows, len(rows)) for rows in sides],
        turns_per_row=turns_per_row,
    ):
        parts[row["conv_id"]].append(row)
    assert set(parts) == {n for n, pair in pairs.items() if any(pair)}

    for conv_id, rows in parts.items():
        prompt = os.path.commonprefix(pairs[conv_id])
        assert [row["part"] for row in rows] == list(range(len(rows)))
        assert sum(row["n_prompt_turns"] for row in rows) == len(prompt)
        assert "".join(row["prompt"] for row in rows) == render_turns(prompt)
        for side, conversation in zip(("chosen", "rejected"), pairs[conv_id]):
            completion = conversation[len(prompt) :]
            assert "".join(row[side] for row in rows) == render_turns(completion)
            assert get_loss_mask_texts(rows, side) == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
        is_trainable = len(rows) == 1 and bool(
            get_loss_mask_texts(rows, "chosen")
            and get_loss_mask_texts(rows, "rejected")
        )
        assert {(row["trainable"], row["n_parts"]) for row in rows} == {
            (is_trainable, len(rows))
        }
        for column in ("prompt", "chosen", "rejected"):
            *offsets, _ = accumulate((len(row[column]) for row in rows), initial=0)
            assert [row[f"{column}_offset"] for row in rows] == offsets


@pytest.mark.parametrize("n_shared", [1025, 1021])
def test_split_pair_is_trainable_only_after_merging_parts(spark, n_shared):
    turns = [(["user", "assistant"][i % 2], f"turn {i}") for i in range(1026)]
    completions = {
        "chosen": turns[n_shared:],
        "rejected": [(role, f"worse {text}") for role, text in turns[n_shared:]],
    }
    sides = [
        [(1, i, *turn) for i, turn in enumerate(turns[:n_shared] + completion)]
        for completion in completions.values()
    ]
    parts = format_preferences(*[table(spark, rows, TURNS_SCHEMA) for rows in sides])
    assert [(row["n_parts"], row["trainable"]) for row in collect_rows(parts)] == [
        (2, False)
    ] * 2
    (pair,) = collect_rows(merge_parts(parts))
    assert (pair["n_prompt_turns"], pair["prompt"], pair["trainable"]) == (
        n_shared,
        render_turns(turns[:n_shared]),
        True,
    )
    for side, completion in completions.items():
        assert pair[side] == render_turns(completion)
        assert get_loss_mask_texts([pair], side) == [
            f"{text}<|im_end|>" for role, text in completion if role == "assistant"
        ]


@pytest.mark.parametrize(("turns_per_row", "n_parts"), [(1024, 1), (1, 4)])
def test_handles_edge_case_rows(spark, turns_per_row, n_parts):
    long_reply = prose(0, 50_000)
    chosen = [(1, 0, None, None)] * 2 + [
        (1, 1, "bot", "b"),
        (1, 1, "bot", "a"),
        (1, None, "bot", long_reply),
    ]
    rejected = [
        (1, 10, "unknown", ""),
        (1, 20, "bot", "a"),
        (1, 30, "bot", "c"),
        (None, 0, "bot", "lost"),
    ]
    template = ChatTemplate("[", ":", "]", "", "bot")
    rows = format_preference_rows(
        spark, chosen, rejected, template=template, turns_per_row=turns_per_row
    )
    texts = [
        "".join(row[column] for row in rows)
        for column in ("prompt", "chosen", "rejected")
    ]
    assert texts == ["[unknown:][bot:a]", f"[bot:b][bot:{long_reply}]", "[bot:c]"]
    assert (get_loss_mask_texts(rows, "chosen"), len(rows)) == (
        ["b]", f"{long_reply}]"],
        n_parts,
    )


def test_handles_empty_input_and_plan_has_no_python_udfs(spark, capsys):
    assert format_preference_rows(spark, [], []) == []
    turns = table(spark, [(1, 0, "user", "Hi")], TURNS_SCHEMA)
    format_preferences(turns, turns).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
