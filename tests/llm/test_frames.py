"""Test row deduplication by key."""

from basketry.llm.frames import deduplicate_by_key
from basketry.scale.scratch import materialize
from tests.llm.corpus import get_physical_plan
from tests.support import make_df


def test_hot_key_duplicates_are_pruned_before_shuffle(splitting_spark):
    rows = [*((7, f"copy {n:03}") for n in range(200)), (8, "alone"), (None, "no id")]
    docs = materialize(make_df(splitting_spark, "doc_id bigint, text string", rows))
    deduplicated = deduplicate_by_key(docs, "doc_id", "text")
    _, before_shuffle = get_physical_plan(deduplicated).split("Exchange", 1)
    assert "WindowGroupLimit" in before_shuffle
    assert sorted(map(tuple, deduplicated.collect())) == [(7, "copy 199"), (8, "alone")]
