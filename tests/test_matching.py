"""Tests for fuzzy matching, connected components and co-occurrence against brute-force results."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import frequent_pairs
from tallyhouse.operators.similarity import (
    candidate_names,
    near_duplicate_groups,
    nearest_names,
)
from tallyhouse.plans.erp import queries
from tallyhouse.plans.generators.shop import Shop
from tests.support import assert_same_rows, create_df, rows_of, run_sql


def normalize_name(name: str | None) -> str:
    return re.sub(" +", " ", (name or "").lower().strip(" "))


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def group_by_brute_force(partners: list[tuple]) -> list[tuple]:
    groups = {key: {key} for key, _ in partners}
    normalized = [
        (key, normalize_name(name)) for key, name in partners if normalize_name(name)
    ]
    for (left_key, left_name), (right_key, right_name) in combinations(normalized, 2):
        if edit_distance(left_name, right_name) <= 1:
            merged = groups[left_key] | groups[right_key]
            groups.update(dict.fromkeys(merged, merged))
    return sorted((key, min(group), len(group)) for key, group in groups.items())


def find_nearest_by_brute_force(name: str, catalogue: list[tuple]) -> tuple:
    distance, key, best_match = min(
        (edit_distance(normalize_name(name), normalize_name(candidate)), key, candidate)
        for key, candidate in catalogue
    )
    return (key, best_match, distance) if distance <= 2 else (None, None, None)


def random_name(rng: random.Random, max_length: int) -> str:
    return "".join(rng.choices("abÁá🍷 ", k=rng.randrange(max_length + 1)))


def add_typos(rng: random.Random, name: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(name) + 1)
        name = name[:pos] + random_name(rng, 1) + name[pos + rng.randrange(2) :]
    return name


def test_names_within_one_edit_are_grouped_transitively(spark):
    rng = random.Random(1)
    names = [random_name(rng, 9) for _ in range(150)] + [
        "x" * 400,
        "x" * 200 + "y" + "x" * 200,
    ]
    names += [add_typos(rng, rng.choice(names[:150]), 1) for _ in range(100)] + [
        None,
        None,
        " ",
        "",
    ]
    partners = list(zip(rng.sample(range(10**12), len(names)), names))
    groups = near_duplicate_groups(
        create_df(spark, "id bigint, name string", partners), "id", "name"
    )
    assert rows_of(groups) == group_by_brute_force(partners)


def test_transposition_counts_as_two_edits(spark):
    partners = create_df(spark, "id bigint, name string", [(1, "marta"), (2, "matra")])
    assert rows_of(near_duplicate_groups(partners, "id", "name")) == [
        (1, 1, 1),
        (2, 2, 1),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_partner_duplicate_groups_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, partners = run_sql(data_dir, "SELECT partner_id, name FROM erp_partners")
    groups = queries.partner_duplicate_groups(spark, data_dir)
    assert rows_of(groups) == group_by_brute_force(partners)


def test_path_and_star_graphs_form_one_component_each(spark):
    edges = [*pairwise(range(1000)), *[(5000, leaf) for leaf in range(2000, 3000)]]
    labels = connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect()
    sizes = Counter((row.component, row.node < 1000) for row in labels)
    assert sorted(sizes.values()) == [1000, 1001]
    assert len({row.component for row in labels}) == 2


@pytest.mark.parametrize(
    "longest, ending", [(24, ""), (7, " of one and the same kind")]
)
def test_nearest_names_match_brute_force(spark, longest, ending):
    rng = random.Random(2)
    names = [random_name(rng, longest) + ending for _ in range(160 if ending else 80)]
    catalogue = list(enumerate(names + ["z" * 300]))
    query_names = {
        add_typos(rng, rng.choice(catalogue)[1], rng.randrange(5)) for _ in range(500)
    }
    matches_df = nearest_names(
        create_df(spark, "asked string", [(name,) for name in query_names]),
        "asked",
        create_df(spark, "id bigint, name string", catalogue),
        "id",
    )
    assert_same_rows(
        matches_df.collect(),
        [(n, *find_nearest_by_brute_force(n, catalogue)) for n in query_names],
    )


def test_candidates_per_name_stay_bounded_as_catalogue_grows(spark):
    def get_mean_candidate_count(catalogue_size: int) -> float:
        catalogue_df = (
            Shop(spark)
            .stocked_catalogue(catalogue_size)
            .selectExpr("lower(product_name) AS known_text")
        )
        sample_df = catalogue_df.orderBy(F.hash("known_text")).limit(300)
        query_df = sample_df.selectExpr("'x' || known_text AS text")
        return candidate_names(query_df, catalogue_df).distinct().count() / 300

    assert get_mean_candidate_count(3000) < 10 and get_mean_candidate_count(30_000) < 10


@pytest.mark.usefixtures("as_on_a_cluster")
def test_product_suggestions_match_brute_force(spark, odd_dir):
    _, catalogue = run_sql(odd_dir, "SELECT product_id, name FROM erp_products")
    _, unknown_products = run_sql(
        odd_dir,
        """SELECT product_name, count(*) FROM (FROM purchase_feed UNION ALL FROM sales_feed)
           WHERE product_name NOT IN (SELECT name FROM erp_products) GROUP BY ALL""",
    )
    expected = [
        (name, line_count, *find_nearest_by_brute_force(name, catalogue))
        for name, line_count in unknown_products
    ]
    assert_same_rows(
        queries.unknown_product_suggestions(spark, odd_dir).collect(), expected
    )


@pytest.mark.parametrize("min_together", [1, 3])
def test_frequent_pairs_are_exact_with_large_baskets(spark, min_together):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(60), size) for size in [60, 58, 40, 40, *[1, 2, 3, 5] * 20]
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= min_together
    ]
    basket_items = create_df(
        spark, "who int, what int", [*rows, *rows[:50], (None, 1), (1, None)]
    )
    pairs = frequent_pairs(basket_items, "who", "what", min_together, slice_items=4)
    assert_same_rows(pairs.collect(), expected)
