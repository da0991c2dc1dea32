"""Test that chat repairs are valid, have minimum cost and preserve all text. All chats are synthetic."""

import random
import re
from itertools import pairwise, product

from barolake.llm.chat_format import (
    START,
    RepairConfig,
    ChatTemplate,
    cheapest_repairs,
    format_chats,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import rows

ROLES = "system", "user", "assistant"
MINIMAL_TEMPLATE = ChatTemplate(
    opening="<{role}>", ending=";", joiner="+", reserved=("<user>",)
)


def turns(spark, records):
    return spark.createDataFrame(
        records, "conv_id long, turn long, role string, text string"
    )


def brute_force_min_cost(roles: tuple, config: RepairConfig) -> int:
    """Return the minimum repair cost over all role assignments; adjacent roles determine transition costs."""
    transition_costs = {
        **dict.fromkeys([(START, "system"), (START, "user"), ("system", "user")], 0),
        **dict.fromkeys(
            [("user", "assistant"), ("assistant", "user"), ("assistant", None)], 0
        ),
        **dict.fromkeys([(START, "assistant"), ("system", "assistant")], config.insert),
        **{(role, role): min(config.merge, config.insert) for role in ROLES[1:]},
        ("system", "system"): config.merge,
        ("user", None): config.insert,
        ("system", None): 2 * config.insert,
    }
    return min(
        config.relabel * sum(old != new for old, new in zip(roles, labels))
        + sum(
            transition_costs.get(pair, 999) for pair in pairwise([START, *labels, None])
        )
        for labels in product(ROLES, repeat=len(roles))
    )


def test_repair_cost_matches_brute_force_minimum():
    for config, n_turns in product(
        [RepairConfig(), RepairConfig(merge=5, relabel=2, insert=1)], range(1, 5)
    ):
        for roles in product([*ROLES, None], repeat=n_turns):
            costs = {
                end_role: repair[0]
                for end_role, repair in cheapest_repairs(roles, START, config).items()
            }
            end_role = config.best_end(costs)
            total_cost = costs[end_role] + config.insert * len(config.closing(end_role))
            assert total_cost == brute_force_min_cost(roles, config)


def test_applies_merge_relabel_and_insert_repairs(spark):
    cases = {
        "system user assistant": ("<system>0;<user>1;<assistant>2;", 0, 0, 0, 0),
        "Human GPT": ("<user>0;<assistant>1;", 0, 0, 0, 0),
        "user assistant assistant": ("<user>0;<assistant>1+2;", 2, 1, 0, 0),
        "user user": ("<user>0;<assistant>1;", 3, 0, 1, 0),
        "assistant": ("<user>;<assistant>0;", 4, 0, 0, 1),
        "user assistant user": (
            "<user>0;<assistant>1;<user>2;<assistant>;",
            4,
            0,
            0,
            1,
        ),
    }
    records = [
        (conv_id, turn, role, str(turn))
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    metric_columns = "repair_cost", "n_merged", "n_relabelled", "n_inserted"
    actual = rows(
        format_chats(turns(spark, records), template=MINIMAL_TEMPLATE),
        "conv_id",
        "text",
        *metric_columns,
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_splitting_long_conversations_preserves_text_and_repair_cost(spark):
    rng = random.Random(0)
    records = [
        (conv_id, turn // 3 * 1_000, rng.choice([*ROLES, None]), f"t{turn}.")
        for conv_id, n_turns in [(1, 900), (None, 200), (3, 5)]
        for turn in range(n_turns)
    ]
    full_chats = format_chats(
        turns(spark, records), template=MINIMAL_TEMPLATE
    ).collect()
    all_parts = (
        format_chats(turns(spark, records), template=MINIMAL_TEMPLATE, part_turns=16)
        .orderBy("part")
        .collect()
    )
    assert len(full_chats) == 3 and max(part.n_turns for part in all_parts) == 16
    for chat in full_chats:
        parts = [part for part in all_parts if part.conv_id == chat.conv_id]
        joined = "".join(part.text for part in parts)
        assert re.fullmatch("(<system>[^<]*;)?(<user>[^<]*;<assistant>[^<]*;)+", joined)
        assert re.findall(r"t\d+\.", joined) == re.findall(r"t\d+\.", chat.text)
        assert sum(part.repair_cost for part in parts) == chat.repair_cost
        spans = [
            part.text[start : start + length]
            for part in parts
            for start, length in part.assistant_spans
        ]
        assert spans == re.findall(
            r"t\d+\.", "".join(re.findall("<assistant>[^<]*", joined))
        )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    records = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b <user> c"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (2, 0, None, None),
        (2, 1, "tool", long_text),
        (None, None, None, None),
    ]
    actual = format_chats(
        add_conflicting_columns(turns(spark, records)), template=MINIMAL_TEMPLATE
    )
    assert rows(actual, "conv_id", "n_turns", "text") == [
        (None, 1, "<user>;<assistant>;"),
        (1, 3, "<user>a+b < user> c;<assistant>last;"),
        (2, 2, f"<user>;<assistant>{long_text};"),
    ]
