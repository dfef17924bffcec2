import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tablewright.errors import AuditFailedError
from tablewright.frames import create_local_df
from tablewright.functions.text import character_ngrams, normalize_for_matching
from tablewright.jobs.products import master
from tablewright.jobs.raw import RawTables
from tablewright.operators import set_lists, similarity
from tablewright.operators.components import find_connected_components
from tablewright.operators.entities import with_entity_id
from tablewright.operators.similarity import find_similar_pairs
from tests.support import bag, rows, rows_grouped


def generate_token_sets(seed):
    """Generate clusters of near-duplicate token sets of varying sizes. Token 0 appears in almost every set."""
    rng, sets = random.Random(seed), []
    for size in (0, 1, 2, 3, 4, 6, 7, 8, 12, 15, 16, 20, 31, 33, 200):
        base_tokens = rng.sample(range(1, 3 * size + 9), size)
        for _ in range(12):
            sampled_tokens = [token for token in base_tokens if rng.random() < 0.92]
            sets.append(
                {
                    *sampled_tokens,
                    *rng.sample(range(60), rng.randint(0, 1 + size // 9)),
                    *[0] * (rng.random() < 0.95),
                }
            )
    return dict(enumerate(sets, start=-50))


def brute_force_similar_pairs(sets, threshold):
    for (left_id, left_tokens), (right_id, right_tokens) in combinations(
        sets.items(), 2
    ):
        if left_tokens and Fraction(
            len(left_tokens & right_tokens), len(left_tokens | right_tokens)
        ) >= Fraction(str(threshold)):
            yield left_id, right_id, len(left_tokens & right_tokens) / len(
                left_tokens | right_tokens
            )


def reference_component_roots(edges):
    components = {}
    for src, dst, *_ in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def make_token_sets_df(spark, sets):
    records = [(set_id, [*tokens, None, *tokens]) for set_id, tokens in sets.items()]
    return create_local_df(
        spark, [*records, (10**6, None)], "id long, tokens array<int>"
    )


@pytest.fixture
def crowded(monkeypatch):
    """Force two rounds of splitting for every splittable posting list, and compare the rest in tiles of size two."""
    for name, value in {
        "_PAIRS_PER_ENTRY": 0,
        "_MOST_SPLITS": 2,
        "_TILE_SIDE": 2,
    }.items():
        monkeypatch.setattr(similarity, name, value)


@pytest.mark.parametrize("threshold", [0.3, 0.75, 1])
def test_similar_pairs_match_brute_force(spark, threshold):
    sets = generate_token_sets(threshold)
    assert rows(find_similar_pairs(make_token_sets_df(spark, sets), threshold)) == bag(
        *brute_force_similar_pairs(sets, threshold)
    )


@pytest.mark.parametrize("threshold", [0.6, 0.75])
def test_posting_list_splitting_and_tiling_preserve_all_pairs(
    spark, crowded, threshold
):
    sets = generate_token_sets(5)
    assert rows(find_similar_pairs(make_token_sets_df(spark, sets), threshold)) == bag(
        *brute_force_similar_pairs(sets, threshold)
    )


def test_spanning_edges_are_valid_pairs_and_preserve_connected_components(
    spark, crowded
):
    sets = generate_token_sets(6)
    edges_df = find_similar_pairs(make_token_sets_df(spark, sets), 0.75, spanning=True)
    expected = bag(*brute_force_similar_pairs(sets, 0.75))
    assert rows(edges_df) <= expected
    assert dict(
        find_connected_components(edges_df.drop("similarity")).collect()
    ) == reference_component_roots(expected)


def test_spanning_edge_count_is_linear_for_large_near_duplicate_cluster(spark):
    tokens_expr = "IF(id % 3 = 0, array_append(sequence(1L, 20L), -id), sequence(100 * id, 100 * id + 20))"
    edges_df = find_similar_pairs(
        spark.range(9000).selectExpr("id", f"{tokens_expr} AS tokens"),
        0.75,
        spanning=True,
    )
    assert edges_df.count() < 5 * 3000
    assert rows(find_connected_components(edges_df.drop("similarity"))) == bag(
        *[(node, 0) for node in range(3, 9000, 3)]
    )


@pytest.mark.parametrize("threshold", [0.6, 0.75, 1])
def test_in_task_posting_list_splitting_preserves_pairs_and_components(
    spark, configure, monkeypatch, threshold
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    monkeypatch.setattr(similarity, "_PAIRS_PER_HELD_ENTRY", 0)
    monkeypatch.setattr(set_lists, "_CHUNK", 500)
    sets = {
        set_id: tokens
        for set_id, tokens in generate_token_sets(7).items()
        if len(tokens) < 100
    }
    df = make_token_sets_df(spark, sets)
    expected = bag(*brute_force_similar_pairs(sets, threshold))
    assert rows(find_similar_pairs(df, threshold)) == expected
    edges = rows(find_similar_pairs(df, threshold, spanning=True))
    assert edges <= expected
    assert reference_component_roots(edges) == reference_component_roots(expected)


def test_emits_each_pair_once_across_small_and_oversized_posting_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "_TILE_SIDE", 16)
    sets = {
        f"set{set_id + 500}": tokens
        for set_id, tokens in generate_token_sets(8).items()
    }
    records = [(name, list(map(str, tokens))) for name, tokens in sets.items()]
    df = create_local_df(spark, records, "id string, tokens array<string>")
    assert rows(find_similar_pairs(df, 0.75)) == bag(
        *brute_force_similar_pairs(sets, 0.75)
    )


def test_shuffle_volume_scales_linearly_with_small_vocabulary(spark):
    def count_grouped_rows_per_set(num_sets):
        df = spark.range(num_sets).selectExpr(
            "id", "transform(sequence(1, 20), n -> pmod(hash(id, n), 80)) AS tokens"
        )
        with rows_grouped(df) as grouped_row_counts:
            find_similar_pairs(df, 0.75, spanning=True).count()
        return sum(grouped_row_counts) / num_sets

    assert count_grouped_rows_per_set(20_000) < 1.05 * count_grouped_rows_per_set(1000)


def test_text_is_normalized_and_split_into_ngrams_by_code_point(spark):
    texts_df = create_local_df(spark, [("A-b É📦\n",), ("ab",), (None,)], "text string")
    ngram_rows = texts_df.select(
        character_ngrams(normalize_for_matching("text"), 3)
    ).collect()
    assert [row[0] for row in ngram_rows] == [["abÉ", "bÉ📦"], [], None]


def test_entity_resolution_is_transitive_and_never_matches_across_columns(spark):
    # All names and email addresses are fictitious.
    records = [
        (5, "northwindtraders", None),
        (4, "northwindtrader", "buyingharbourexample"),
        (3, "somethingelse", "buyingharbourexamples"),
        (2, "buyingharbourexample", "ab"),
        (1, None, "ab"),
        (7, "somethingelse", None),
    ]
    df = create_local_df(spark, records, "id int, name string, email string")
    resolved_df = with_entity_id(df, "id", ["name", "email"], 0.75, name="entity")
    assert rows(resolved_df, "id", "entity") == bag(
        (5, 3), (4, 3), (3, 3), (7, 3), (2, 2), (1, 1)
    )


@pytest.mark.parametrize("fault", ["lost", "twice"])
def test_customer_master_with_missing_or_duplicate_customer_is_not_published(
    spark, store, awkward_tables, monkeypatch, fault
):
    def build_faulty_master(customers, orders):
        master_df = customers.select(
            "customer_id", col("customer_id").alias("business_id")
        ).orderBy("customer_id")
        return (
            master_df.offset(1)
            if fault == "lost"
            else master_df.union(master_df.limit(1))
        )

    store.commit({"customer_master": store.write("customer_master", spark.range(1))})
    monkeypatch.setattr(master, "customer_master", build_faulty_master)
    with pytest.raises(
        AuditFailedError,
        match="has_every_customer" if fault == "lost" else "grain_unique",
    ):
        master.publish_customer_master(RawTables(spark, awkward_tables), store)
    assert rows(store.reopened().read("customer_master")) == bag((0,))
