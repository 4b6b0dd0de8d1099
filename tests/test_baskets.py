"""Test market basket analysis against brute-force enumeration."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from footfall.operators import baskets
from footfall.plans import products, sql
from footfall.sources.schemas import ACTIONS
from tests.support import create_df, rows, fetch_sql_rows


def create_orders_df(spark, id_lists, column="order_product_ids"):
    return create_df(
        spark, ACTIONS, [{column: ",".join(map(str, ids))} for ids in id_lists]
    )


@pytest.mark.parametrize(
    ("catalogue", "sizes"), [(70, [1, 2, 3, 5, 12, 40]), (2000, [2, 160])]
)
def test_cooccurrences_match_brute_force_for_small_and_large_overlapping_baskets(
    spark, catalogue, sizes
):
    rng = random.Random(3)
    id_lists = [rng.choices(range(catalogue), k=rng.choice(sizes)) for _ in range(40)]
    id_lists += id_lists[:7]
    cooccurrences = defaultdict(Counter)
    for ids in id_lists:
        for product, other_product in permutations({str(item) for item in ids}, 2):
            cooccurrences[product][other_product] += 1
    expected = sorted(
        (product, other_product, rank, count)
        for product, pair_counts in cooccurrences.items()
        for rank, (other_product, count) in enumerate(
            sorted(pair_counts.items(), key=lambda item: (-item[1], item[0]))[:5], 1
        )
    )
    assert (
        rows(baskets.get_top_cooccurring_products(create_orders_df(spark, id_lists)))
        == expected
    )


def test_very_large_baskets_are_counted_without_materialising_all_pairs(spark):
    ids = [f"{n:05d}" for n in range(50_000)]
    result_df = baskets.get_top_cooccurring_products(
        create_orders_df(spark, [ids, ids[2:], ["49999", "00001"]])
    )
    assert result_df.count() == 5 * len(ids)
    assert rows(result_df.filter("product_id = '49999'").drop("product_id")) == [
        (f"0000{n}", n, 2) for n in range(1, 6)
    ]


def test_frequent_itemsets_match_level_wise_search(spark, data_dir):
    category_rows = fetch_sql_rows(
        f"SELECT {sql.split_id_list('order_category_ids')} FROM user_visit_action",
        data_dir,
    )
    transactions = [set(ids) for (ids,) in category_rows if ids]
    expected, level = [], [((), transactions)]
    while level:
        next_level = []
        for itemset, supporting_baskets in level:
            for item, count in Counter(
                item for basket in supporting_baskets for item in basket
            ).items():
                if (
                    (not itemset or item > itemset[-1])
                    and count >= 5
                    and count * 200 >= len(transactions)
                ):
                    superset = (*itemset, item)
                    expected.append(
                        (
                            ",".join(superset),
                            len(superset),
                            count,
                            count / len(transactions),
                        )
                    )
                    next_level.append(
                        (
                            superset,
                            [basket for basket in supporting_baskets if item in basket],
                        )
                    )
        level = next_level
    assert rows(products.frequent_category_sets(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize(("others", "listed"), [(1393, True), (1394, False)])
def test_min_support_threshold_is_inclusive(spark, others, listed):
    actions_df = create_orders_df(
        spark, [["a", "a"]] * 7 + [["b"]] * others, "order_category_ids"
    )
    assert (
        "a" in {row[0] for row in rows(baskets.find_frequent_itemsets(actions_df))}
    ) == listed


def test_no_frequent_itemsets_below_min_basket_count(spark):
    assert (
        rows(
            baskets.find_frequent_itemsets(
                create_orders_df(spark, [["a"]] * 4, "order_category_ids")
            )
        )
        == []
    )


def test_large_basket_of_frequent_categories_counts_towards_support(spark):
    id_lists = [[category] for category in range(190) for _ in range(4)] + [range(190)]
    itemsets = rows(
        baskets.find_frequent_itemsets(
            create_orders_df(spark, id_lists, "order_category_ids")
        )
    )
    assert [row[1:3] for row in itemsets] == [(1, 5)] * 190
