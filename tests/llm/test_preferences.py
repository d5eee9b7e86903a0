"""Test preference pair formatting against a Python reference. All chat turns are synthetic."""

import random
import re

from tests.comparing import assert_rows_equal
from tests.llm import texts
from tillwise.llm.preferences import (
    ChatTemplate,
    format_preference_parts,
    format_preferences,
    group_conversations,
)
from tillwise.sources.literals import create_literal_df

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
PAIRS_SCHEMA = f"pair long, chosen {TURNS_SCHEMA}, rejected {TURNS_SCHEMA}"

QUESTION = ("user", "Open? 🛒")
YES = ("assistant", "Yes.")
NO = ("assistant", "No")


def make_pairs_df(spark, pairs):
    return create_literal_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], PAIRS_SCHEMA
    ).repartition(2)


def filled(turns) -> list[tuple]:
    return [(role or "unknown", text or "") for role, text in turns or []]


def render(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prompts_completions_and_masks_match_reference_for_random_pairs(spark):
    rng = random.Random(1)
    sample_turns = [
        QUESTION,
        YES,
        NO,
        ("assistant", None),
        ("assistant", ""),
        (None, "who"),
        ("user", "No"),
    ]
    pairs = [
        (None, None),
        (None, [YES]),
        ([("assistant", "é" * 500_000)], [QUESTION, YES] * 3000),
    ]
    for _ in range(300):
        prefix, chosen_turns, rejected_turns = (
            rng.choices(sample_turns, k=rng.randrange(4)) for _ in range(3)
        )
        pairs.append((prefix + chosen_turns, prefix + rejected_turns))
    result = format_preferences(make_pairs_df(spark, pairs * 2)).collect()
    assert len(result) == 2 * len(pairs)
    for row in result:
        chosen, rejected = map(filled, pairs[row.pair % len(pairs)])
        prefix_len = max(
            n
            for n in range(min(len(chosen), len(rejected)) + 1)
            if chosen[:n] == rejected[:n]
        )
        assert (row.n_prompt_turns, row.prompt) == (
            prefix_len,
            render(chosen[:prefix_len]),
        )
        for side, turns in (
            ("chosen", chosen[prefix_len:]),
            ("rejected", rejected[prefix_len:]),
        ):
            completion = row[f"{side}_completion"]
            assert completion == render(turns)
            assert [completion[start:end] for start, end in row[f"{side}_mask"]] == [
                f"{text}<|im_end|>" for role, text in turns if role == "assistant"
            ]


def test_status_flags_invalid_training_pairs(spark):
    cases = [
        ([QUESTION, YES], [QUESTION, NO], "ok"),
        ([YES, QUESTION], [NO, QUESTION], "ok"),
        ([QUESTION, YES], [QUESTION, YES], "identical"),
        (None, [], "identical"),
        ([QUESTION, YES], [QUESTION], "nothing_to_learn"),
        ([("user", "<|im_end|>"), YES], [("user", "<|im_end|>"), NO], "forged_marker"),
    ]
    result = format_preferences(make_pairs_df(spark, [case[:2] for case in cases]))
    assert_rows_equal(
        result.select("pair", "status"), enumerate(case[2] for case in cases)
    )
    assert not re.search("Python|hashpartitioning", texts.get_executed_plan(result))


def test_custom_chat_template(spark):
    template = ChatTemplate(
        "### ", ": ", "</s>", "", trained_roles=("assistant", "user")
    )
    row = format_preferences(
        make_pairs_df(spark, [([YES, QUESTION], [YES, NO])]), template
    ).first()
    assert (row.prompt, row.chosen_completion) == (
        "### assistant: Yes.</s>",
        "### user: Open? 🛒</s>",
    )
    assert row.chosen_mask == [(10, 21)]


def test_turns_are_sorted_deduplicated_and_split_into_bounded_parts(spark):
    rows = [(1, 1, *YES), (1, 0, *QUESTION), (1, 1, *YES), (1, 1, *NO), (1, 2, *NO)]
    rows += [(None, 0, *YES), (None, None, None, None)]
    turns = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    conversations = group_conversations(
        texts.with_conflicting_columns(turns), turns_per_part=2
    )
    expected = [
        (1, 0, [QUESTION[1], "Yes."]),
        (1, 1, ["No"]),
        (None, 0, [None, "Yes."]),
    ]
    assert_rows_equal(conversations.select("conv_id", "part", "turns.text"), expected)
    assert group_conversations(turns.limit(0)).isEmpty()


def test_concatenated_parts_match_unsplit_pair(scattered):
    rng = random.Random(2)
    sample_turns = [QUESTION, YES, NO, (None, None)] * 5 + [("user", "<|im_end|>")]
    pairs = [([QUESTION, YES] * 3, [QUESTION, NO] * 3)]
    for _ in range(200):
        prefix, chosen_turns, rejected_turns, suffix = (
            rng.choices(sample_turns, k=rng.randrange(n)) for n in (6, 3, 3, 5)
        )
        pairs.append(
            (
                [QUESTION, *prefix, *chosen_turns, *suffix],
                [QUESTION, *prefix, *rejected_turns, *suffix],
            )
        )
    rows = [
        (
            n or None,
            offset // 2,
            n,
            chosen[offset : offset + 2],
            rejected[offset : offset + 2],
        )
        for n, (chosen, rejected) in enumerate(pairs)
        for offset in range(0, max(len(chosen), len(rejected)), 2)
    ]
    parts = create_literal_df(
        scattered, rows, f"conv_id long, part long, {PAIRS_SCHEMA}"
    )
    result = format_preference_parts(parts).orderBy("part").collect()
    assert len(result) == len(rows) and len({row.status for row in result}) == 4
    for expected in format_preferences(make_pairs_df(scattered, pairs)).collect():
        pair_parts = [row for row in result if row.pair == expected.pair]
        assert {
            (row.n_prompt_turns, row.status, row.n_parts) for row in pair_parts
        } == {(expected.n_prompt_turns, expected.status, len(pair_parts))}
        assert "".join(row.prompt for row in pair_parts) == expected.prompt
        for side in ("chosen", "rejected"):
            text, mask = "", []
            for row in pair_parts:
                mask += [
                    (len(text) + start, len(text) + end)
                    for start, end in row[f"{side}_mask"]
                ]
                text += row[f"{side}_completion"]
            assert (text, mask) == (
                expected[f"{side}_completion"],
                expected[f"{side}_mask"],
            )


def test_extra_columns_and_empty_tables(spark):
    pairs = texts.with_conflicting_columns(make_pairs_df(spark, [([YES], [NO])]))
    texts.assert_columns_preserved(format_preferences(pairs), "prompt")
    assert format_preferences(pairs.limit(0)).isEmpty()
