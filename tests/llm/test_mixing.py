import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows
from tripmart.llm.mixing import (
    LEVELS,
    MixtureConfig,
    allocate_leaf_budgets,
    mix_documents,
    select_mixture,
)


def budgets(spark, leaves, mixture):
    leaves_df = spark.createDataFrame(
        leaves, "domain string, lang string, source string, tokens long"
    )
    return {
        tuple(row[:3]): row.budget
        for row in allocate_leaf_budgets(leaves_df, mixture).collect()
    }


def compute_reference_budgets(leaves, budget, mixture, depth=0):
    if depth == len(LEVELS):
        return {leaves[0][:3]: budget}
    children = defaultdict(list)
    for leaf in leaves:
        children[leaf[depth]].append(leaf)
    weight = {name: mixture.weights[LEVELS[depth]].get(name, 1) for name in children}
    capacity = {
        name: mixture.max_epochs * sum(leaf[3] for leaf in children[name])
        for name in children
    }
    allocated = dict.fromkeys(children, Fraction(0))
    while remaining := budget - sum(allocated.values()):
        under_capacity = [name for name in children if allocated[name] < capacity[name]]
        for name in under_capacity:
            share = Fraction(
                remaining * weight[name], sum(map(weight.get, under_capacity))
            )
            allocated[name] = min(allocated[name] + share, capacity[name])
    leaf_budgets = {}
    for name, child_leaves in children.items():
        leaf_budgets |= compute_reference_budgets(
            child_leaves, allocated[name], mixture, depth + 1
        )
    return leaf_budgets


def test_redistributes_unused_budget_to_siblings_first(spark):
    leaves = [
        ("web", "en", "small", 10),
        ("web", "en", "large", 1000),
        ("web", "de", "large", 1000),
        ("web", "de", "banned", 1000),
        ("books", "en", "only", 100),
    ]
    mixture = MixtureConfig({"source": {"banned": 0}}, tokens=1000, max_epochs=2)
    assert budgets(spark, leaves, mixture) == {
        ("web", "en", "small"): 20,
        ("web", "en", "large"): 380,
        ("web", "de", "large"): 400,
        ("books", "en", "only"): 200,
    }


@pytest.mark.usefixtures("at_scale")
def test_budgets_match_iterative_redistribution_and_sum_to_total(spark):
    rng = random.Random(0)
    names = ["a", "b", "c", None]
    leaves = [
        (domain, lang, source, int(10 ** rng.uniform(9, 13)))
        for domain in names
        for lang in names
        for source in rng.sample(names, 3)
    ]
    weights = {level: {name: rng.randint(1, 9) for name in "abc"} for level in LEVELS}
    mixture = MixtureConfig(weights, max_epochs=2)
    total = sum(leaf[3] for leaf in leaves)
    actual = budgets(spark, leaves, mixture)
    assert sum(actual.values()) == total
    expected = compute_reference_budgets(leaves, total, mixture)
    assert all(
        abs(actual[path] - share) <= len(LEVELS) for path, share in expected.items()
    )


def test_each_leaf_selects_prefix_of_deterministically_shuffled_epochs(spark):
    input_rows = [
        (n, generate_text(n, 1 + n % 9), "en", "rare" if n < 100 else "hot")
        for n in range(600)
    ]
    docs = create_documents_df(spark, input_rows)
    mixture = MixtureConfig(tokens=2400, max_epochs=3)
    selection = select_mixture(docs, mixture)
    selected_rows = sorted(selection.collect(), key=lambda row: row.token_offset)
    assert not any(
        node in get_executed_plan(selection)
        for node in ("Python", "Arrow", "Cartesian")
    )
    for source, full_epochs in (("rare", 2), ("hot", 0)):
        leaf_rows = [row for row in selected_rows if row.source == source]
        offsets = list(accumulate((row.n_tokens for row in leaf_rows), initial=0))
        assert [row.token_offset for row in leaf_rows] == offsets[:-1]
        assert offsets[-2] < 1200 <= offsets[-1]
        ids_by_epoch = [
            [row.doc_id for row in leaf_rows if row.epoch == n]
            for n in range(full_epochs + 1)
        ]
        assert all(sorted(ids) == list(range(100)) for ids in ids_by_epoch[:-1])
        assert len(set(ids_by_epoch[-1])) == len(ids_by_epoch[-1])
        assert len(set(map(tuple, ids_by_epoch))) == len(ids_by_epoch)

    selected_keys = Counter((row.doc_id, row.epoch) for row in selected_rows)
    assert (
        rows(mix_documents(docs.repartition(5), mixture), "doc_id", "epoch")
        == selected_keys
    )
    assert (
        rows(select_mixture(docs, replace(mixture, seed=1)), "doc_id", "epoch")
        != selected_keys
    )


def test_mixes_edge_case_rows_when_budget_exceeds_capacity(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    mixed = mix_documents(docs, MixtureConfig(tokens=10**15, max_epochs=2))
    assert mixed.columns == docs.columns
    assert rows(mixed, "doc_id", "epoch", "domain") == Counter(
        (doc_id, epoch, "mine")
        for doc_id in (None, 1004, 1005, -1006)
        for epoch in (0, 1)
    )


@pytest.mark.parametrize(
    "options",
    [{"weights": {"site": {}}}, {"weights": {"lang": {"en": -1}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_mixture_config(options):
    with pytest.raises(ValueError):
        MixtureConfig(**options)
