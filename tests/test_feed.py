"""Feed history, reconciliation and leaderboard changes on small made-up rows."""

import datetime
import pathlib

from conftest import landed

from castbook.operators.leaderboard import counts_before, rank_changes
from castbook.sources.landed import first_landed_credits


def test_rank_changes_of_the_latest_day(spark):
    old = landed(spark, ["A\tT\t1", "A\tT\t2", "B\tT\t1", "C\tT\t1"], "old.tsv", "2026-01-02 23:59:59")
    new = landed(spark, ["B\tT\t3", "B\tT\t4", "D\tT\t1"], "new.tsv", "2026-01-03 00:00:00")
    again = old.selectExpr("file_name", "byte_offset", "value", "landed_at + INTERVAL 1 DAY AS landed_at")
    counts = counts_before(first_landed_credits(old.union(new).union(again), ["actor"]))
    got = {tuple(r) for r in rank_changes(counts).collect()}
    assert got == {("A", 2, 2, 1, 2), ("B", 1, 3, 2, 1), ("C", 3, 1, 2, 1), ("D", 3, 1, None, 0)}
