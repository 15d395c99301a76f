"""Properties over the small tables: counts add up, merging is split-proof,
and results do not depend on how the data is partitioned."""

import pytest
from pyspark.sql import functions as F

from castbook import tables
from castbook.operators.casts import cast_lists
from castbook.operators.credits import credits_per_actor, credits_per_year, invalid_years, merge_counts
from castbook.sources.landed import parsed_credits


@pytest.fixture(scope="module")
def credit_table(spark, small_tables):
    return parsed_credits(tables.credit_lines(spark, small_tables))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_sum_to_credits(credit_table):
    n = credit_table.count()
    assert credits_per_actor(credit_table).agg(F.sum("credit_count")).first()[0] == n
    valid = credits_per_year(credit_table, strict=False).agg(F.sum("credit_count")).first()[0]
    assert valid + invalid_years(credit_table).count() == n


@pytest.mark.parametrize("parts", [2, 3, 7])
def test_merging_any_split_equals_counting_all(spark, credit_table, parts):
    split = credit_table.withColumn("_part", F.pmod(F.xxhash64("file_name", "byte_offset"), F.lit(parts)))
    partials = [credits_per_actor(split.where(F.col("_part") == p)) for p in range(parts)]
    union = partials[0]
    for p in partials[1:]:
        union = union.unionByName(p)
    assert rows(merge_counts(union)) == rows(credits_per_actor(credit_table))
    twice = merge_counts(merge_counts(union).unionByName(spark.createDataFrame([], union.schema)))
    assert rows(twice) == rows(credits_per_actor(credit_table))


def test_partition_count_does_not_change_results(spark, credit_table):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = (rows(credits_per_actor(credit_table)), rows(cast_lists(credit_table)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = (rows(credits_per_actor(credit_table.repartition(5))), rows(cast_lists(credit_table.repartition(3))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_actor_spelling_variants_brute_force(credit_table):
    import re
    import unicodedata
    from collections import defaultdict

    from castbook.operators.credits import actor_spelling_variants

    def key(a):
        t = re.sub(r"\s+", " ", unicodedata.normalize("NFC", a).lower())
        t = re.sub(r"^\s+", "", re.sub(r"[\s,]+$", "", t))
        return re.sub(r"\s*,\s*", ", ", t)

    groups, counts = defaultdict(set), defaultdict(int)
    for r in credit_table.select("actor").collect():
        groups[key(r.actor)].add(r.actor)
        counts[key(r.actor)] += 1
    want = {k: (sorted(v, key=lambda s: s.encode()), counts[k]) for k, v in groups.items() if len(v) >= 2}
    got = {r.spelling_key: (r.spellings, r.credit_count) for r in actor_spelling_variants(credit_table).collect()}
    assert got == want
