"""Test conversation repair against a search over all edit scripts. All chat turns are synthetic."""

import heapq
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise, product
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortgauge.llm import conversations, viterbi
from cohortgauge.llm.viterbi import EditCosts
from cohortgauge.operators.frames import create_literal_df
from tests.failures import simulate_executor_loss
from tests.llm import made_up

ROLES = ["system", "user", "assistant"]


@pytest.fixture(autouse=True)
def few_tasks(configure) -> None:
    """Limit shuffle partitions: with tiny inputs and many stages, more tasks only add overhead."""
    configure("spark.sql.shuffle.partitions", 2)


def find_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in turns:
        stripped = text.encode().strip()
        flags = [not stripped, (role, text) in seen, stripped[-1:] not in b".!?"]
        violations.append(
            next((f for f, flag in zip(conversations.FAULTS, flags) if flag), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_edit_script(
    turns: list[tuple[str, str]], costs: EditCosts
) -> tuple[int, str, tuple[str, ...]]:
    """Find the minimum-cost edit script that produces a valid conversation.

    Uses uniform-cost search, breaking ties lexicographically by edit codes.
    """
    violations = find_violations(turns)
    queue = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, script, index, roles, lines = heapq.heappop(queue)
        if not re.fullmatch("s?(ua)*u?", roles) or (index, roles[-1:]) in visited:
            continue
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, script, lines
        visited.add((index, roles[-1:]))
        transitions = [("I", costs.insert, 0, role, "") for role in ROLES[1:]]
        if index < len(turns):
            heapq.heappush(
                queue, (cost + costs.delete, script + "D", index + 1, roles, lines)
            )
        if index < len(turns) and violations[index] not in ("blank", "duplicate"):
            (original_role, text), penalty = turns[index], costs.truncated * (
                violations[index] == "truncated"
            )
            transitions += [
                ("R", costs.rerole + penalty, 1, role, text) for role in ROLES[1:]
            ]
            transitions += [("K", penalty, 1, original_role, text)]
        for edit, edit_cost, n_consumed, role, text in transitions:
            next_state = (
                index + n_consumed,
                roles + (role[:1] or "?"),
                (*lines, f"{role}:{text}"),
            )
            heapq.heappush(queue, (cost + edit_cost, script + edit, *next_state))


def build_expected_reports(
    rows: list[tuple], conv_ids: set, costs: EditCosts = EditCosts()
) -> dict:
    turns_by_conv, reports = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id in conv_ids:
        turns = [row[2:] for row in sorted(turns_by_conv[conv_id])]
        turn_numbers = {
            turn for is_not_null, turn, _, _ in turns_by_conv[conv_id] if is_not_null
        }
        cost, script, lines = find_min_cost_edit_script(turns, costs)
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(
                find_violations(turns).count(violation)
                for violation in conversations.FAULTS
            ),
            sum(
                a[:1] + b[:1] not in ("su", "ua", "au")
                for (a, _), (b, _) in pairwise(turns)
            ),
            *(cost, script, sha256("\n".join(lines).encode()).hexdigest()),
        )
    return reports


def make_turns_df(spark, rows: list[tuple]):
    turns_df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return made_up.with_colliding_columns(turns_df).repartition(3)


def assert_min_cost_repairs(
    spark, rows: list[tuple], chunk_rows: int, costs: EditCosts = EditCosts()
):
    conv_ids = {-99, *(row[0] for row in rows)}
    edits_df = conversations.repair_conversations(
        make_turns_df(spark, rows), costs=costs, chunk_rows=chunk_rows
    )
    simulate_executor_loss(spark)
    summary_df = conversations.summarise_repairs(
        edits_df, create_literal_df(spark, zip(conv_ids), "id long")
    )
    reports = conversations.with_audit_columns(summary_df, edits_df).collect()
    assert len(reports) == len(conv_ids)
    assert {row[0]: row[1:] for row in reports} == build_expected_reports(
        rows, conv_ids, costs
    )


def test_repairs_all_conversations_of_up_to_three_turns(spark):
    turn_templates = list(
        product([*ROLES, "tool"], ["Turn {}.", "Turn {}", " ", "Same!"])
    )
    cases = [
        case for length in (1, 2, 3) for case in product(turn_templates, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, case in enumerate(cases)
        for turn, (role, text) in enumerate(case)
    ]
    assert_min_cost_repairs(spark, rows, chunk_rows=50)


@pytest.mark.parametrize(
    ("chunk_rows", "costs"),
    [(2, EditCosts()), (7, EditCosts(5, 2, 1, 0)), (4096, EditCosts(1, 9, 4, 12))],
)
def test_repairs_random_conversations_with_nulls_ties_and_duplicates(
    spark, as_if_large, chunk_rows, costs
):
    rng = random.Random(chunk_rows)
    texts = [
        None,
        "",
        " \t\n",
        " ",
        "Yes. \n",
        "Same!",
        *["No {}", "So {}?", "Ok {}."] * 5,
    ]
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, *range(-2, 30)]),
            rng.choice([None, "", "User", "agent", *ROLES, *ROLES[1:] * 6]),
            (text := rng.choice(texts)) and text.format(n),
        )
        for n in range(2500)
    ]
    long_turns = [
        (200, 0, "user", made_up.LONG_TEXT + suffix) for suffix in ("b.", "a.", "a.")
    ]
    assert_min_cost_repairs(spark, rows + rows[:50] + long_turns, chunk_rows, costs)


@pytest.mark.parametrize(
    ("speakers", "repeats", "most_passes"),
    [(ROLES[1:], 1, 2), (["user"], 1, 16), (ROLES, 300, 16)],
)
def test_long_conversation_converges_in_few_passes(
    spark, speakers, repeats, most_passes
):
    message_ids = [n // repeats for n in range(1001)]
    rows = [
        (1, turn, speakers[n % len(speakers)], f"Line {n}.")
        for turn, n in enumerate(message_ids)
    ]
    with mock.patch.object(viterbi, "staged", wraps=viterbi.staged) as staged_spy:
        assert_min_cost_repairs(spark, rows, chunk_rows=9)
    passes = [
        call
        for call in staged_spy.call_args_list
        if "has_converged" in call.args[0].columns
    ]
    assert 2 <= len(passes) <= most_passes


def test_edits_include_repaired_turns_and_violations(spark):
    rows = [(1, 0, "user", "Hi.")] * 2 + [(1, 1, "user", "Yes?"), (1, 4, "user", "So")]
    rows += [(1, 5, "assistant", "Right."), (1, 6, "user", "Bye!")]
    edits_df = conversations.repair_conversations(make_turns_df(spark, rows)).orderBy(
        "place", "step"
    )
    assert edits_df.select(
        "edit", "cost", "role", "text", "turn", "fault"
    ).collect() == [
        ("K", 0, "user", "Hi.", 0, None),
        ("D", 4, None, None, 0, "duplicate"),
        ("R", 3, "assistant", "Yes?", 1, None),
        ("K", 3, "user", "So", 4, "truncated"),
        ("K", 0, "assistant", "Right.", 5, None),
        ("K", 0, "user", "Bye!", 6, None),
        ("I", 3, "assistant", "", None, None),
    ]
    assert Counter(row.illegal for row in edits_df.collect()) == {
        True: 3,
        False: 3,
        None: 1,
    }


@pytest.mark.parametrize("n_rows", [600, 0])
def test_repaired_turns_match_reference_and_are_numbered_consecutively(
    spark, configure, n_rows
):
    configure("spark.sql.shuffle.partitions", 4)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    choice = random.Random(0).choice
    texts = ["", "Same!", *["Line {}."] * 5]
    conv_ids = [*[None] * 40, *range(40)]
    rows = [
        (choice(conv_ids), 3 * n, choice(ROLES), choice(texts).format(n))
        for n in range(n_rows)
    ]
    expected = Counter(
        (conv_id, turn, *line.split(":"))
        for conv_id in set(conv_ids)
        for turn, line in enumerate(
            find_min_cost_edit_script(
                [row[2:] for row in rows if row[0] == conv_id], EditCosts()
            )[2]
        )
    )
    turns_df = conversations.get_repaired_turns(
        conversations.repair_conversations(make_turns_df(spark, rows))
    )
    assert turns_df.columns == ["conv_id", "turn", "role", "text"]
    assert Counter(map(tuple, turns_df.collect())) == expected


def test_digests_reuse_existing_text_shuffle(spark, as_if_large, capsys):
    rows = [(n // 4, n % 4, ROLES[1 + n % 2], f"Line {n}.") for n in range(40)]
    edits_df = conversations.repair_conversations(make_turns_df(spark, rows))
    conversations.with_audit_columns(
        spark.range(10).toDF("conv_id"), edits_df
    ).explain()
    _, single_task_plan, multi_task_plan = capsys.readouterr().out.split("MapInArrow")
    assert [
        plan.count("REPARTITION_BY_COL") for plan in (single_task_plan, multi_task_plan)
    ] == [1, 2]


@pytest.mark.parametrize("n_distinct", [1, 1500])
def test_long_conversation_or_duplicate_rows_do_not_skew_partitions(
    spark, configure, n_distinct
):
    configure("spark.sql.shuffle.partitions", 6)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    turns = [n % n_distinct for n in range(1500)]
    rows = [(None, turn, ROLES[1 + turn % 2], f"Line {turn}.") for turn in turns]
    edits_df = conversations.repair_conversations(
        make_turns_df(spark, [*rows, (1, 0, "user", "Hi.")]), chunk_rows=25
    )
    partition_sizes = [
        size for _, size in edits_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
    assert {row.conv_id for row in edits_df.filter("lane IS NULL").collect()} == {1}


def test_empty_input_produces_no_edits(spark):
    assert_min_cost_repairs(spark, [], chunk_rows=4096)


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
