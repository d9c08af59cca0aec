"""Tests for chat formatting and role repair. The inline chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest

from stillwatch.llm import plans
from stillwatch.llm.chat import ChatTemplate, format_chats
from stillwatch.llm.roles import ALLOWED_TRANSITIONS, START_STATE, RoleRepair, TurnRules
from tests.llm.texts import with_conflicting_columns
from tests.support import create_df, collect_rows, read_table_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(opening="{role}(", closing=")", separator="+")
ROLES = ("system", "user", "assistant", "tool")


def min_repair_cost(roles, rules, state=START_STATE, insertions_left=3):
    """Return the minimum repair cost by brute-force search over all repair sequences."""
    costs = [0] if not roles and state in rules.final else []
    for role in ALLOWED_TRANSITIONS[state] if insertions_left else ():
        costs.append(
            rules.insert + min_repair_cost(roles, rules, role, insertions_left - 1)
        )
    for role in ROLES if roles else ():
        if role == state or role in ALLOWED_TRANSITIONS[state]:
            label_cost = (
                0 if role == roles[0] else rules.relabel if roles[0] else rules.label
            )
            remaining_cost = min_repair_cost(roles[1:], rules, role, 2)
            costs.append(label_cost + rules.merge * (role == state) + remaining_cost)
    return min(costs, default=10**6)


def formatted(spark, rows, **options):
    turns = with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    chats = collect_rows(format_chats(turns, template=COMPACT_TEMPLATE, **options))
    return sorted(
        chats, key=lambda row: (row["conv_id"] is None, row["conv_id"], row["part"])
    )


@pytest.mark.parametrize(
    "rules", [TurnRules(), TurnRules(merge=9, insert=1), TurnRules(relabel=1)]
)
def test_repairs_are_valid_and_have_minimum_cost(rules):
    repair = RoleRepair(rules)
    for roles in (
        roles for count in (1, 2, 3) for roles in product([*ROLES, None], repeat=count)
    ):
        moves = repair.plan(roles, START_STATE, repair.closing_costs)
        closing_roles = repair.closing(moves[-1].role)
        repaired_roles = [
            r
            for move in moves
            for r in (*move.inserted, *[move.role] * (not move.merges))
        ]
        repaired_roles = [START_STATE, *repaired_roles, *closing_roles]
        assert all(
            b in ALLOWED_TRANSITIONS[a]
            for a, b in zip(repaired_roles, repaired_roles[1:])
        )
        assert repaired_roles[-1] == "assistant"
        assert sum(m.cost for m in moves) + rules.insert * len(
            closing_roles
        ) == min_repair_cost(roles, rules)


def test_merges_inserts_and_relabels_turns(spark):
    cases = {
        "system user assistant": ("system(0)user(1)assistant(2)", 0),
        "Human bot tool AI": ("user(0)assistant(1)tool(2)assistant(3)", 0),
        "user user assistant": ("user(0+1)assistant(2)", 2),
        "assistant user": ("user()assistant(0)user(1)assistant()", 6),
        "user system user assistant": ("user(0)assistant(1)user(2)assistant(3)", 4),
        "user narrator": ("user(0)assistant(1)", 1),
    }
    rows = [
        (conv_id, turn, role, str(turn))
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    actual = formatted(spark, rows)
    assert [(row["text"], row["repair_cost"]) for row in actual] == list(cases.values())
    counts = [
        (row["n_merged"], row["n_inserted"], row["n_relabelled"]) for row in actual
    ]
    assert counts == [(0, 0, 0), (0, 0, 0), (1, 0, 0), (0, 2, 0), (0, 0, 1), (0, 0, 1)]


def test_preserves_all_corpus_turns_in_order(spark, corpus):
    expected = defaultdict(list)
    for turn in sorted(
        read_table_rows(corpus, "conversations"), key=lambda turn: turn["turn"]
    ):
        expected[turn["conv_id"]].append((turn["role"], turn["text"]))
    actual = {
        row["conv_id"]: [
            (span["role"], row["text"][span["start"] : span["end"]])
            for span in row["spans"]
            if span["action"] != "inserted"
        ]
        for row in collect_rows(plans.formatted_chats(spark, corpus))
    }
    assert actual == expected


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "🙂" * 1_000_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
    ]
    rows += [(2, 0, None, None), (2, 1, None, long_text), (None, None, None, None)]
    texts = [row["text"] for row in formatted(spark, rows)]
    assert texts == [
        "user(a+b)assistant(last)",
        f"user()assistant({long_text})",
        "user()assistant()",
    ]


def test_split_conversation_matches_unsplit_output(spark, either_join):
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            n // 3 * 1000 if conv_id else None,
            rng.choice([*ROLES, None]),
            f"t{n}",
        )
        for conv_id, count in [(1, 300), (2, 7), (3, 8), (None, 40)]
        for n in range(count)
    ]
    parts = formatted(spark, rows + rows[:50], part_turns=7)
    assert max(part["n_turns"] for part in parts) == 7
    for unsplit in formatted(spark, rows):
        conv_parts = [part for part in parts if part["conv_id"] == unsplit["conv_id"]]
        assert "".join(part["text"] for part in conv_parts) == unsplit["text"]
        assert sum(part["repair_cost"] for part in conv_parts) == unsplit["repair_cost"]


def test_empty_table(spark):
    assert formatted(spark, []) == []
