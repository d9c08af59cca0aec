"""Format tables of chat turns as training text with a valid role sequence."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.positions import with_global_position
from stillwatch.llm.roles import START_STATE, RoleRepair, TurnRules
from stillwatch.operators.folding import fold_groups
from stillwatch.operators.joins import Lookup
from stillwatch.runtime import materialize

TURNS_PER_PART = 2048

_PART_KEY = ["conv_id", "part"]
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_RENDERED_SCHEMA = (
    "conv_id bigint, part bigint, text string, "
    "spans array<struct<turn bigint, role string, action string, start bigint, end bigint>>, "
    "n_turns int, n_merged int, n_relabelled int, n_inserted int, repair_cost bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The prefix and suffix of each message, and the separator between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair each conversation's role sequence at minimum cost and render it as ``text``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text`` columns. In the result,
    ``spans`` holds the code point offsets of each turn's content (for loss masking), its final role
    and an ``action``: kept, merged, relabelled, relabelled_and_merged or inserted. The remaining
    columns hold the turn counts and the repair cost.

    Each conversation yields one row with ``part`` 0, unless it has more than ``part_turns`` turns.
    Longer conversations are split across tasks and yield several parts, whose texts concatenate in
    order to exactly the unsplit result.

    Duplicate rows are dropped. Null turn numbers sort last, and ties are broken by role and text.
    A null or unknown role is assigned the best-fitting role, and null text is treated as empty.
    Turns with a null ``conv_id`` form a single conversation. Text is never truncated.
    """
    repair = RoleRepair(rules)
    rows = turns.selectExpr(
        "struct(bigint(conv_id) AS id) AS conv_id",
        "turn IS NULL AS unnumbered",
        "bigint(turn) AS turn",
        "role",
        "coalesce(text, '') AS text",
    )
    turn_counts = rows.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(F.col("count") > part_turns).select("conv_id")
    )
    if long_conv_ids.isEmpty():
        parts_df = rows.withColumn("part", F.lit(0))
    else:
        lookup = Lookup(long_conv_ids, "conv_id")
        rows = rows.withColumn("spread", F.hash("text"))
        unsplit_df = lookup.join(rows, "left_anti").withColumn("part", F.lit(0))
        split_df = _split_into_parts(lookup.join(rows, "left_semi"), part_turns)
        parts_df = unsplit_df.unionByName(
            split_df.join(_compute_boundary_states(split_df, repair), _PART_KEY),
            allowMissingColumns=True,
        )
    return fold_groups(
        parts_df,
        _PART_KEY,
        _TURN_ORDER,
        partial(_render_part, repair, template),
        _RENDERED_SCHEMA,
    )


def _split_into_parts(rows: DataFrame, part_turns: int) -> DataFrame:
    numbered_df = with_global_position(rows.distinct(), "conv_id", *_TURN_ORDER)
    start_positions = numbered_df.groupBy("conv_id").agg(
        F.min("position").alias("start")
    )
    joined_df = Lookup(start_positions, "conv_id").join(numbered_df)
    return joined_df.withColumn("part", F.expr(f"(position - start) div {part_turns}"))


def _compute_boundary_states(rows: DataFrame, repair: RoleRepair) -> DataFrame:
    """Compute each part's initial ``state`` and suffix costs (``after``, null for the last part).

    Parts are summarized independently, so only the small per-part summaries of a conversation are
    shuffled to a single task: once for a backward pass over the costs, and once for a forward pass
    over the states.
    """
    base_schema = "conv_id struct<id bigint>, part bigint"

    def compute_transition_costs(turns: Iterator[dict]) -> Iterator[dict]:
        turns = list(turns)
        yield turns[0] | {
            "costs": repair.crossing_costs(_normalize_roles(repair, turns))
        }

    def propagate_costs_backward(parts: Iterator[dict]) -> Iterator[dict]:
        suffix_costs = None
        for part in parts:
            yield part | {"after": suffix_costs}
            exit_costs = np.array(suffix_costs or list(repair.closing_costs.values()))
            suffix_costs = (
                (np.array(part["costs"]) + exit_costs[:, None]).min(axis=0).tolist()
            )

    def compute_exit_states(turns: Iterator[dict]) -> Iterator[dict]:
        turns = list(turns)
        roles = _normalize_roles(repair, turns)
        suffix_costs = _get_suffix_costs(repair, turns[0])
        yield turns[0] | {
            "exits": [
                repair.plan(roles, s, suffix_costs)[-1].role for s in repair.states
            ]
        }

    def propagate_states_forward(parts: Iterator[dict]) -> Iterator[dict]:
        state = START_STATE
        for part in parts:
            yield part | {"state": state}
            state = part["exits"][repair.states.index(state)]

    roles_df = rows.select(*_PART_KEY, "position", "role")
    order_cols = ["position"]
    costs_df = fold_groups(
        roles_df,
        _PART_KEY,
        order_cols,
        compute_transition_costs,
        f"{base_schema}, costs array<array<double>>",
    )
    costs_df = costs_df.withColumn("back", -F.col("part"))
    base_schema = f"{base_schema}, after array<double>"
    suffix_costs_df = fold_groups(
        costs_df, ["conv_id"], ["back"], propagate_costs_backward, base_schema
    )
    exit_states_df = fold_groups(
        roles_df.join(suffix_costs_df, _PART_KEY),
        _PART_KEY,
        order_cols,
        compute_exit_states,
        f"{base_schema}, exits array<string>",
    )
    return fold_groups(
        exit_states_df,
        ["conv_id"],
        ["part"],
        propagate_states_forward,
        f"{base_schema}, state string",
    )


def _normalize_roles(repair: RoleRepair, turns: list[dict]) -> list[str | None]:
    return [repair.known_role(turn["role"]) for turn in turns]


def _get_suffix_costs(repair: RoleRepair, turn: dict) -> dict[str, float]:
    return (
        dict(zip(repair.states, turn["after"]))
        if turn.get("after")
        else repair.closing_costs
    )


def _render_part(
    repair: RoleRepair, template: ChatTemplate, rows: Iterator[dict]
) -> Iterator[dict]:
    turns = list(
        {(row["turn"], row["role"], row["text"]): row for row in rows}.values()
    )
    first_turn = turns[0]
    roles = _normalize_roles(repair, turns)
    transcript = _TranscriptBuilder(template, first_turn.get("state") or START_STATE)
    steps = repair.plan(roles, transcript.state, _get_suffix_costs(repair, first_turn))
    for turn, role, step in zip(turns, roles, steps):
        transcript.insert(step.inserted)
        changes = ["relabelled"] * (step.role != role) + ["merged"] * step.merges
        transcript.add(
            turn["turn"], step.role, "_and_".join(changes) or "kept", turn["text"]
        )
    closing_roles = () if first_turn.get("after") else repair.closing(transcript.state)
    transcript.insert(closing_roles)
    actions = [span["action"] for span in transcript.spans]
    yield {
        "conv_id": first_turn["conv_id"]["id"],
        "part": first_turn["part"],
        "text": "".join(transcript.pieces)
        + ("" if first_turn.get("after") else template.closing),
        "spans": transcript.spans,
        "n_turns": len(turns),
        "n_merged": sum("merged" in action for action in actions),
        "n_relabelled": sum("relabelled" in action for action in actions),
        "n_inserted": actions.count("inserted"),
        "repair_cost": sum(step.cost for step in steps)
        + repair.rules.insert * len(closing_roles),
    }


class _TranscriptBuilder:
    """Accumulates rendered text and spans. A message is closed only when the next one opens."""

    def __init__(self, template: ChatTemplate, state: str):
        self.template = template
        self.state = state
        self.pieces: list[str] = []
        self.spans: list[dict] = []

    def add(self, turn: int | None, role: str, action: str, text: str) -> None:
        if action.endswith("merged"):
            prefix = self.template.separator
        else:
            prefix = "" if self.state == START_STATE else self.template.closing
            prefix += self.template.opening.replace("{role}", role)
        start = (self.spans[-1]["end"] if self.spans else 0) + len(prefix)
        self.spans.append(
            {
                "turn": turn,
                "role": role,
                "action": action,
                "start": start,
                "end": start + len(text),
            }
        )
        self.pieces += [prefix, text]
        self.state = role

    def insert(self, roles: tuple[str, ...]) -> None:
        for role in roles:
            self.add(None, role, "inserted", "")
