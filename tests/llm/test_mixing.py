"""Test data mixing against exact fractional targets and sequential block allocation."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil, floor, inf, nan

import duckdb
import pyarrow as pa
import pytest

from cohortgauge.llm import jobs, mixing, sql
from cohortgauge.operators.frames import create_literal_df
from tests.comparison import assert_same_rows, capture_executed_plans
from tests.failures import simulate_executor_loss
from tests.llm import made_up

WEIGHTS = {
    "big": 2,
    "b": 7,
    "c": 7,
    "scarce": 5,
    "tiny": 1,
    "void": 3,
    "unwanted": 0,
    None: 4,
}
N_DOCS = {
    "big": 400,
    "b": 150,
    "c": 150,
    "scarce": 6,
    "tiny": 1,
    "unwanted": 5,
    "new": 5,
    None: 30,
}
_RNG = random.Random(0)
DOC_SIZE_ROWS = [
    (f"{s}{n}", s, _RNG.randrange(120))
    for s, count in N_DOCS.items()
    for n in range(count)
]
DOC_SIZE_ROWS += [("empty", "void", 0), ("long", "big", 9000)]
BLOCK, SHARD = 50, 16


def compute_expected_targets(
    sizes: dict, weights: dict, budget: int
) -> dict[object, Fraction]:
    capped = {source for source in sizes if not weights.get(source)}
    targets = dict.fromkeys(sizes, Fraction(0))
    while uncapped := sizes.keys() - capped:
        remaining_budget = budget - sum(targets[source] for source in capped)
        scale = Fraction(remaining_budget, sum(weights[source] for source in uncapped))
        targets |= {
            source: min(scale * weights[source], 3 * sizes[source])
            for source in uncapped
        }
        if not (over_cap := {s for s in uncapped if scale * weights[s] > 3 * sizes[s]}):
            break
        capped |= over_cap
    return targets


def sum_sizes_by_source(rows: list[tuple]) -> Counter:
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    return sizes


def build_mix(spark, rows=DOC_SIZE_ROWS, n_files: int = 3, **options) -> mixing.MixPlan:
    docs = create_literal_df(
        spark, rows, "doc_id string, source string, size int"
    ).repartition(n_files)
    weights = create_literal_df(spark, WEIGHTS.items(), "source string, weight int")
    return mixing.plan_mix(
        docs, weights, block_tokens=BLOCK, shard_blocks=SHARD, **options
    )


@pytest.fixture(scope="module")
def plan(spark) -> mixing.MixPlan:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "_CLAIMS_PER_ROW", 100)
        return build_mix(spark)


def test_quotas_match_sequential_sainte_lague_allocation(plan):
    sizes = sum_sizes_by_source(DOC_SIZE_ROWS)
    targets = compute_expected_targets(sizes, WEIGHTS, sizes.total())
    assert {row.source: row.target for row in plan.sources.collect()} == pytest.approx(
        targets
    )
    assert targets["scarce"] == 3 * sizes["scarce"] and targets["b"] == targets["c"]

    max_blocks = {source: ceil(targets[source] / BLOCK) for source in sizes}
    allocated, quotas = Counter(), Counter()
    for position in range(floor(sizes.total() / BLOCK + 0.5)):
        candidates = [
            source for source in sizes if allocated[source] < max_blocks[source]
        ]
        selected = min(
            candidates,
            key=lambda s: (-targets[s] / (2 * allocated[s] + 1), s is None, s),
        )
        allocated[selected] += 1
        quotas[position // SHARD, selected] += 1
    assert {
        (row.shard, row.source): row.blocks for row in plan.quotas.collect()
    } == quotas


def test_spans_fill_blocks_and_finish_each_epoch_before_repeating_tokens(plan):
    block_sizes = Counter()
    token_reads = defaultdict(Counter)
    block_sources = {}
    for span in sorted(plan.spans.collect(), key=lambda span: span.offset):
        assert (span.offset, span.shard) == (
            block_sizes[span.position],
            span.position // SHARD,
        )
        assert block_sources.setdefault(span.position, span.source) == span.source
        block_sizes[span.position] += span.length
        token_reads[span.doc_id].update(range(span.start, span.start + span.length))
    assert sorted(block_sizes) == list(range(len(block_sizes)))
    sampled_sizes = sum_sizes_by_source(
        [
            (None, block_sources[position], size)
            for position, size in block_sizes.items()
        ]
    )
    exhausted_sources = {
        source
        for source, size in sum_sizes_by_source(DOC_SIZE_ROWS).items()
        if sampled_sizes[source] == 3 * size
    }
    partial_block_sources = [
        block_sources[position]
        for position, size in block_sizes.items()
        if size != BLOCK
    ]
    assert Counter(partial_block_sources) <= Counter(exhausted_sources)
    quotas = Counter(
        (position // SHARD, source) for position, source in block_sources.items()
    )
    assert {
        (row.shard, row.source): row.blocks for row in plan.quotas.collect()
    } == quotas

    read_counts = defaultdict(set)
    for row in plan.documents.collect():
        assert row.taken == sum(
            token_reads[row.doc_id][token] for token in range(row.size)
        )
        assert row.taken == token_reads[row.doc_id].total()
        read_counts[row.source] |= {
            token_reads[row.doc_id][token] for token in range(row.size)
        }
    assert all(
        max(counts) <= min(3, min(counts) + 1)
        for counts in read_counts.values()
        if counts
    )


def test_mix_depends_on_seed_but_not_partitioning_or_executor_loss(spark, plan):
    simulate_executor_loss(spark)
    spans = Counter(plan.spans.collect())
    assert (
        Counter(build_mix(spark, DOC_SIZE_ROWS[::-1], n_files=7).spans.collect())
        == spans
    )
    reseeded = build_mix(spark, seed=1)
    assert Counter(reseeded.quotas.collect()) == Counter(plan.quotas.collect())
    assert Counter(reseeded.documents.collect()) != Counter(plan.documents.collect())


def test_oversized_budget_is_capped_at_max_epochs(spark):
    mix_plan = build_mix(
        spark, [("x", "b", 100), ("y", "c", None), ("z", "c", -4)], budget=10**6
    )
    assert sorted(
        mix_plan.documents.select("doc_id", "size", "target", "taken").collect()
    ) == [
        ("x", 100, 300, 300),
        ("y", 0, 0, 0),
        ("z", 0, 0, 0),
    ]


def test_includes_sources_smaller_than_one_block(spark):
    mix_plan = build_mix(spark, [("x", "b", 1000), ("y", "c", 2), ("z", "tiny", 15)])
    sampled_sizes = dict(mix_plan.documents.select("doc_id", "taken").collect())
    assert sampled_sizes == {"x": 950, "y": 6, "z": 45}


def build_two_source_mix(spark, weights: list[tuple], **options) -> mixing.MixPlan:
    docs = create_literal_df(
        spark, [(1, "a", 10), (2, "b", 10)], "doc_id int, source string, size int"
    )
    weights = create_literal_df(spark, weights, "source string, weight double")
    return mixing.plan_mix(docs, weights, block_tokens=5, **options)


def test_treats_nan_weight_as_missing(spark):
    mix_plan = build_two_source_mix(
        spark, [("a", 1.0), ("a", nan), ("a", None), ("b", nan)]
    )
    assert dict(mix_plan.documents.select("doc_id", "taken").collect()) == {1: 20, 2: 0}


@pytest.mark.parametrize(
    ("weight", "budget"), [(inf, 10), (1.0, inf), (1.0, nan), (1.0, -1)]
)
def test_rejects_invalid_weights_and_budgets(spark, weight, budget):
    with pytest.raises(ValueError, match="finite"):
        build_two_source_mix(spark, [("a", weight)], budget=budget)


def test_sizes_and_targets_match_reference_sql(spark, tmp_path):
    # Grow sizes by a factor of 1.5 so that sources hit the epoch cap one after another.
    sources = [None, "", *"abcdefghijkl"]
    docs = [(n, "word\t" * int(1.5**n), source) for n, source in enumerate(sources)]
    docs += [(*row, "odd") for row in made_up.EDGE_CASE_ROWS if len(row[1] or "") < 100]
    made_up.documents(spark, docs, ", source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{tmp_path}/*/*.parquet'")
        expected = pa.table(connection.sql(sql.SOURCE_TARGETS))
    assert_same_rows(
        jobs.source_mix(spark, str(tmp_path)).drop("taken", "source"), expected
    )


def assert_near_targets(result: list, docs: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in docs
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in result) == Counter(
        doc_sizes
    )
    sizes = sum_sizes_by_source(doc_sizes)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, {s: n % 3 + 1 for n, s in enumerate(sorted_sources)}, sizes.total()
    )
    sampled_sizes = sum_sizes_by_source(
        [(None, row.source, row.taken) for row in result]
    )
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        assert abs(sampled_sizes[row.source] - row.target) < jobs.BLOCK_WORDS


def test_job_is_within_one_block_of_targets_without_python_udfs(spark, study_tables):
    result = []
    plans = capture_executed_plans(
        spark, lambda: result.extend(jobs.source_mix(spark, study_tables).collect())
    )
    assert not any(
        keyword in plans
        for keyword in ("Python", "Pandas", "Arrow", "CartesianProduct")
    )
    docs = jobs.table(spark, study_tables, "documents").select(
        "doc_id", "text", "source"
    )
    assert_near_targets(result, docs.collect())


@pytest.mark.parametrize("rows", [made_up.EDGE_CASE_ROWS, [(1, None), (2, " ")], []])
def test_returns_one_result_per_edge_case_row(spark, tmp_path, as_if_large, rows):
    sources = [None, "", "Z", "a", "￿", "\U00010000"]
    docs = [(*row, sources[n % len(sources)]) for n, row in enumerate(rows)]
    docs_df = made_up.with_colliding_columns(
        made_up.documents(spark, docs, ", source string")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_near_targets(jobs.source_mix(spark, str(tmp_path)).collect(), docs)
