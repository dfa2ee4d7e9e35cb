"""Test hierarchy traversal on paths much longer than those in the sample tables."""

from basketry.operators.hierarchy import find_ancestors, resolve_final_successors
from tests.support import assert_rows, make_df


def test_finds_ancestors_of_deep_branch_ending_in_cycle(spark):
    depth, cycle_start = 70, 60
    parents = {level: level + 1 for level in range(depth)} | {depth: cycle_start}
    tree_df = make_df(
        spark,
        "category_tree",
        [(str(node), str(parent)) for node, parent in parents.items()],
    )
    expected = [
        (
            str(node),
            str(ancestor),
            ancestor - node + (depth + 1 - cycle_start if ancestor < node else 0),
        )
        for node in parents
        for ancestor in range(min(node, cycle_start), depth + 1)
    ]
    assert_rows(find_ancestors(tree_df), expected)


def test_long_successor_chain_is_not_flagged_as_cycle(spark):
    length = 1000
    chain = [{"item": f"c{n}", "replaced_by": f"c{n + 1}"} for n in range(length)]
    cycle = [{"item": f"r{n}", "replaced_by": f"r{(n + 1) % 64}"} for n in range(64)]
    assert_rows(
        resolve_final_successors(make_df(spark, "item_catalog", chain + cycle)),
        [(f"c{n}", f"c{length}", length - n, "unknown") for n in range(length)]
        + [(row["item"], None, None, "loop") for row in cycle],
    )
