"""Tests for chat rendering and role repair. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import product

import pytest

from bidledger.llm import queries
from bidledger.llm.chat import Template, render_chats
from bidledger.llm.role_repair import (
    VALID_TRANSITIONS,
    ROLES,
    START,
    UNKNOWN,
    EditCosts,
    find_min_cost_paths,
    build_closing_step,
    build_turn_steps,
)
from tests.llm.corpus import table, with_clashing_columns
from tests.support import assert_same_rows, read_table

BRACKET_TEMPLATE = Template("<<", ">>", "+")


def run_format_chats(spark, rows, **options):
    turns = with_clashing_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )
    return render_chats(turns, BRACKET_TEMPLATE, **options)


@cache
def least_cost(roles, costs, state=START, insertions=0):
    """Brute-force the minimum repair cost for a conversation that must end with an assistant turn."""
    candidates = [0] if not roles and state == "assistant" else []
    if insertions < 3:
        candidates += [
            costs.insert + least_cost(roles, costs, role, insertions + 1)
            for role in VALID_TRANSITIONS[state]
        ]
    for role in ROLES if roles else ():
        relabel_cost = (
            0
            if role == roles[0]
            else costs.guess if roles[0] == UNKNOWN else costs.relabel
        )
        if role == state or role in VALID_TRANSITIONS[state]:
            candidates.append(
                relabel_cost
                + costs.merge * (role == state)
                + least_cost(roles[1:], costs, role)
            )
    return min(candidates, default=10**6)


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(merge=9, insert=1),
        EditCosts(merge=5, insert=7, relabel=1),
    ],
)
def test_repair_cost_matches_brute_force_minimum(costs):
    steps = build_turn_steps(costs)
    closing_step = build_closing_step(costs, ["assistant"])
    for roles in (
        roles
        for length in (1, 2, 3, 4)
        for roles in product((*ROLES, UNKNOWN), repeat=length)
    ):
        (path,) = find_min_cost_paths(START, [*map(steps.get, roles), closing_step])
        assert path.cost == least_cost(roles, costs), roles


def test_renders_all_repair_types_and_edge_cases(spark):
    rows = [
        *[(1, 2, " GPT", "c"), (1, 0, "System", "a"), (1, 1, "human", "b")],
        *[
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
            (2, None, "assistant", None),
        ],
        *[
            (3, 0, "assistant", "<<user"),
            (None, 0, None, "x" * 10**6),
            (None, 1, "narrator", ""),
        ],
        *[(4, 0, "user", "a"), (4, 1, "system", "b"), (4, 2, "user", "c")],
    ]
    expected = [
        (1, "<<system\na>>\n<<user\nb>>\n<<assistant\nc>>\n", 3, 0, 0, 0, 0),
        (2, "<<user\na+a+b>>\n<<assistant\n>>\n", 4, 2, 0, 0, 2),
        (3, "<<user\n>>\n<<assistant\n< <user>>\n", 1, 0, 0, 1, 3),
        (4, "<<user\na>>\n<<assistant\nb>>\n<<user\nc>>\n", 3, 0, 1, 0, 4),
        (None, f"<<user\n{'x' * 10**6}>>\n<<assistant\n>>\n", 2, 0, 2, 0, 2),
    ]
    assert_same_rows(run_format_chats(spark, rows).drop("part", "roles"), expected)


def test_chunking_long_conversations_preserves_text_and_cost(spark):
    rng = random.Random(1)
    lengths = {None: 300, 1: 8, 2: 5, 3: 4, **dict.fromkeys(range(4, 20), 23)}
    rows = [
        (conv_id, turn // 2, rng.choice([*ROLES, None]), "ab"[turn % 3 == 0])
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]

    def render_and_reassemble(part_turns):
        chats = defaultdict(lambda: ["", [], 0])
        for part in (
            run_format_chats(
                spark, rows, final_roles=["assistant"], part_turns=part_turns
            )
            .orderBy("part")
            .collect()
        ):
            assert part.n_turns <= part_turns
            for index, value in enumerate((part.text, part.roles, part.repair_cost)):
                chats[part.conv_id][index] += value
        return chats

    chats = render_and_reassemble(4)
    assert chats == render_and_reassemble(1000) and set(chats) == set(lengths)
    for text, roles, _ in chats.values():
        assert (
            re.fullmatch("".join(f"<<{role}\n[ab+]*>>\n" for role in roles), text)
            and roles[-1] == "assistant"
        )
        assert all(
            next_role in VALID_TRANSITIONS[prev_role]
            for prev_role, next_role in zip([START, *roles], roles)
        )


def test_empty_input_returns_no_rows(spark):
    assert run_format_chats(spark, []).collect() == []


def test_valid_sample_conversations_render_without_repairs(spark, sample_dir):
    texts = defaultdict(str)
    for turn in sorted(
        read_table(sample_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        texts[
            turn["conv_id"]
        ] += f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n"
    result = queries.formatted_chats(spark, sample_dir).select(
        "conv_id", "text", "repair_cost"
    )
    assert_same_rows(result, [(*chat, 0) for chat in texts.items()])
