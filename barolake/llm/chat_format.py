"""Render conversations for training after a minimum-cost repair of their role sequence.

A valid conversation is an optional system turn followed by alternating user and assistant turns.
Each input turn may be relabelled, and is then kept as is, merged into the previous turn, or preceded
by an empty turn. Dynamic programming over this state machine finds the minimum-cost path.

Long conversations are split into parts. Each part yields a small matrix of costs between every pair
of states. These determine the boundary states, so each part is repaired and rendered independently.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    trim,
    udf,
)

from barolake.llm.frames import configure_python_tasks
from barolake.operators.joins import join_aggregate
from barolake.session import set_aside

# State machine: each state is the role of the previous turn, mapped to the roles allowed next.
START, SYSTEM, USER, ASSISTANT = STATES = "start", "system", "user", "assistant"
ROLE_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
END = "end"
# Alternative role names used by public chat datasets.
ROLE_ALIASES = {"human": USER, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}

_RENDERED_SCHEMA = (
    "text string, n_turns long, repair_cost long, n_merged long, n_relabelled long, "
    "n_inserted long, assistant_spans array<struct<start: long, length: long>>"
)


class RepairAction(NamedTuple):
    """The repair applied to one input turn."""

    role: str
    merged: bool
    filler: str | None


@dataclass(frozen=True)
class RepairConfig:
    """Repair costs and the roles allowed to end a conversation."""

    merge: int = 2
    relabel: int = 3
    insert: int = 4
    last_roles: tuple[str, ...] = (ASSISTANT,)

    def moves(
        self, state: str, input_role: str | None
    ) -> Iterator[tuple[int, RepairAction]]:
        """Yield each valid ``(cost, action)`` for a turn with ``input_role`` in ``state``."""
        for role in (USER, ASSISTANT, SYSTEM):
            cost = 0 if role == input_role else self.relabel
            if role in ROLE_TRANSITIONS[state]:
                yield cost, RepairAction(role, False, None)
            if role == state:
                yield cost + self.merge, RepairAction(role, True, None)
            for filler in ROLE_TRANSITIONS[state]:
                if role in ROLE_TRANSITIONS[filler]:
                    yield cost + self.insert, RepairAction(role, False, filler)

    def closing(self, state: str) -> list[str]:
        """Return the roles of the empty turns needed to reach a valid end from ``state``."""
        if state in self.last_roles:
            return []
        return [ROLE_TRANSITIONS[state][0], *self.closing(ROLE_TRANSITIONS[state][0])]

    def best_end(self, costs: dict[str, float]) -> str:
        """Return the final state with the lowest cost, including any required closing turns."""
        return min(
            costs,
            key=lambda state: costs[state] + self.insert * len(self.closing(state)),
        )


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the separator between merged turns. Defaults to the ChatML format."""

    opening: str = "<|im_start|>{role}\n"
    ending: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escape(self, text: str) -> str:
        """Insert a space into reserved tokens so that message text cannot inject a new turn."""
        for token in self.reserved:
            text = text.replace(token, f"{token[0]} {token[1:]}")
        return text


def format_chats(
    turns_df: DataFrame,
    repairs: RepairConfig = RepairConfig(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1_024,
) -> DataFrame:
    """Repair and render conversations from (``conv_id``, ``turn``, ``role``, ``text``) rows.

    Returns one row per ``part`` of up to ``part_turns`` turns, which is almost always one row per
    conversation. Concatenating ``text`` in part order gives the transcript. Each row also has
    input turn and repair counts, and the character spans of the assistant's text.

    Null text is treated as empty. Null or unknown roles are relabelled to minimize cost. Rows are
    deduplicated, ties on turn number are ordered by role and text, and null turn numbers sort last.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    configure_python_tasks(turns_df.sparkSession)
    entry = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        lower(trim("role")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    entries_df = turns_df.select("conv_id", entry.alias("entry"))
    long_chats_df = set_aside(
        entries_df.groupBy("conv_id").count().filter(col("count") > part_turns)
    )
    if long_chats_df.isEmpty():
        parts_df = _build_single_part_chats(entries_df)
    else:
        split_df = _split_long_chats(
            join_aggregate(entries_df, long_chats_df, ["conv_id"], "left_semi"),
            repairs,
            part_turns,
        )
        parts_df = _build_single_part_chats(
            join_aggregate(entries_df, long_chats_df, ["conv_id"], "left_anti")
        ).unionByName(split_df)

    @udf(returnType=_RENDERED_SCHEMA, useArrow=True)
    def render(roles, texts, first_state, last_state):
        return _render(
            _normalize_roles(roles), texts, first_state, last_state, repairs, template
        )

    rendered = render("entries.role", "entries.text", "first_state", "last_state")
    return parts_df.select("conv_id", "part", inline(array(rendered)))


@lru_cache(maxsize=256)
def cheapest_repairs(
    roles: tuple[str | None, ...], state: str, repairs: RepairConfig
) -> dict[str, tuple[int, list[RepairAction]]]:
    """Return the minimum cost and its actions for each final state reachable from ``state``.

    Ties go to the repair that :meth:`RepairConfig.moves` yields first.
    """
    costs, backpointers = {state: 0}, []
    for input_role in roles:
        next_costs, predecessors = {}, {}
        for prev_state, prev_cost in costs.items():
            for cost, action in repairs.moves(prev_state, input_role):
                if prev_cost + cost < next_costs.get(action.role, math.inf):
                    next_costs[action.role], predecessors[action.role] = (
                        prev_cost + cost,
                        (prev_state, action),
                    )
        costs = next_costs
        backpointers.append(predecessors)
    return {
        last_state: (cost, _backtrack(backpointers, last_state))
        for last_state, cost in costs.items()
    }


def _backtrack(backpointers: list[dict[str, tuple]], state: str) -> list:
    path = []
    for predecessors in reversed(backpointers):
        state, step = predecessors[state]
        path.append(step)
    return path[::-1]


def _normalize_roles(roles: Sequence[str | None]) -> tuple[str | None, ...]:
    return tuple(ROLE_ALIASES.get(role, role) for role in roles)


def _build_single_part_chats(entries_df: DataFrame) -> DataFrame:
    chats_df = entries_df.groupBy("conv_id").agg(
        sort_array(collect_set("entry")).alias("entries")
    )
    return chats_df.withColumns(
        {"part": lit(0).cast("long"), "first_state": lit(START), "last_state": lit(END)}
    )


def _split_long_chats(
    entries_df: DataFrame, repairs: RepairConfig, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, each with its required first and last state."""
    parts_df = (
        _add_turn_index(entries_df.distinct())
        .groupBy("conv_id", expr(f"number DIV {part_turns}").alias("part"))
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )

    @udf(returnType="array<double>", useArrow=True)
    def compute_cost_matrix(roles):
        paths_by_start = [
            cheapest_repairs(_normalize_roles(roles), start, repairs)
            for start in STATES
        ]
        return [
            float(paths[end][0]) if end in paths else math.inf
            for paths in paths_by_start
            for end in STATES
        ]

    @udf(returnType="array<string>", useArrow=True)
    def find_boundary_states(cost_matrices):
        return _find_boundary_states(cost_matrices, repairs)

    costs_df = parts_df.select(
        "conv_id", struct("part", compute_cost_matrix("entries.role").alias("costs"))
    )
    costs_by_chat = costs_df.toDF("conv_id", "table").groupBy("conv_id")
    states_df = (
        costs_by_chat.agg(sort_array(collect_list("table")).alias("tables"))
        .select("conv_id", find_boundary_states("tables.costs").alias("states"))
        .selectExpr("*", "explode(sequence(0L, size(states) - 2)) AS part")
        .selectExpr(
            "conv_id",
            "part",
            "states[part] AS first_state",
            "states[part + 1] AS last_state",
        )
    )
    return join_aggregate(parts_df, states_df, ["conv_id", "part"], "inner")


def _add_turn_index(entries_df: DataFrame) -> DataFrame:
    """Add a zero-based turn index per conversation without sorting all its turns in one task."""
    sorted_df = entries_df.repartitionByRange("conv_id", "entry").sortWithinPartitions(
        "conv_id", "entry"
    )
    position_cols = {
        "slice": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    materialized_df = set_aside(sorted_df.withColumns(position_cols))
    running_count = F.sum("turns").over(Window.partitionBy("conv_id").orderBy("slice"))
    offsets_df = (
        materialized_df.groupBy("conv_id", "slice")
        .agg(count("*").alias("turns"), F.max("place").alias("last_place"))
        .select(
            "conv_id", "slice", (running_count - 1 - col("last_place")).alias("shift")
        )
    )
    joined_df = join_aggregate(materialized_df, offsets_df, ["conv_id", "slice"])
    return joined_df.selectExpr("conv_id", "entry", "place + shift AS number")


def _find_boundary_states(
    cost_matrices: Sequence[Sequence[float]], repairs: RepairConfig
) -> list[str]:
    """Return each part's initial state on the overall minimum-cost path, followed by ``END``."""
    costs, backpointers = {START: 0.0}, []
    for matrix in cost_matrices:
        next_costs, predecessors = {}, {}
        for prev_state, prev_cost in costs.items():
            row = matrix[STATES.index(prev_state) * len(STATES) :]
            for next_state, cost in zip(STATES, row, strict=False):
                if prev_cost + cost < next_costs.get(next_state, math.inf):
                    next_costs[next_state], predecessors[next_state] = (
                        prev_cost + cost,
                        (prev_state, prev_state),
                    )
        costs = next_costs
        backpointers.append(predecessors)
    return [*_backtrack(backpointers, repairs.best_end(costs)), END]


def _render(
    roles: tuple[str | None, ...],
    texts: Sequence[str],
    first_state: str,
    last_state: str,
    repairs: RepairConfig,
    template: ChatTemplate,
) -> dict:
    """Render one part as a :data:`_RENDERED_SCHEMA` record.

    A non-final part leaves its last turn open so that the next part can merge into it.
    """
    paths = cheapest_repairs(roles, first_state, repairs)
    is_last_part = last_state == END
    if is_last_part:
        last_state = repairs.best_end(
            {state: cost for state, (cost, _) in paths.items()}
        )
    cost, actions = paths[last_state]
    closing_roles = repairs.closing(last_state) if is_last_part else []

    def open_turn(role: str) -> str:
        return template.ending + template.opening.format(role=role)

    # open_turn also closes the previous turn, so trim that delimiter from the very first turn.
    trim_length = len(template.ending) if first_state == START else 0
    fragments, spans, offset = [], [], -trim_length
    for action, text in zip(actions, map(template.escape, texts), strict=True):
        prefix = template.joiner if action.merged else open_turn(action.role)
        prefix = open_turn(action.filler) + prefix if action.filler else prefix
        if action.role == ASSISTANT and text:
            spans.append({"start": offset + len(prefix), "length": len(text)})
        fragments += [prefix, text]
        offset += len(prefix) + len(text)
    fragments += [
        *map(open_turn, closing_roles),
        template.ending if is_last_part else "",
    ]
    return {
        "text": "".join(fragments)[trim_length:],
        "n_turns": len(actions),
        "repair_cost": cost + repairs.insert * len(closing_roles),
        "n_merged": sum(action.merged for action in actions),
        "n_relabelled": sum(
            action.role != input_role
            for action, input_role in zip(actions, roles, strict=True)
        ),
        "n_inserted": sum(action.filler is not None for action in actions)
        + len(closing_roles),
        "assistant_spans": spans,
    }
