"""Releases, star tables, landing alerts, near titles and text reports on hand-made lines."""

import datetime
import random

import pytest

from castbook.operators import monitoring, near_titles
from castbook.plans import release
from castbook.sources.landed import distinct_lines
from castbook.streaming import star
from conftest import landed


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


LINES = ["Doe, Ann\tRiver\t1999", "Doe, Ann\tRiver\t????", "﻿Roe\t﻿Town\t02001", "Bo\tRiver\t1999", "no credit"]


def test_a_release_replaces_the_last_one_only_when_complete(spark, out_dir, monkeypatch):
    root = f"{out_dir}/release"
    lines = landed(spark, LINES)
    want = [("actor_leaderboard", "Bo", "1"), ("actor_leaderboard", "Doe, Ann", "2"), ("actor_leaderboard", "﻿Roe", "1"),
            ("cast_by_title", "River", "Ann Doe, Ann Doe, "), ("cast_by_title", "﻿Town", ""), ("credits_per_year", "1999", "2"), ("credits_per_year", "2001", "1")]
    with pytest.raises(FileNotFoundError):
        release.released_records(spark, root)
    assert rows(release.publish_release(spark, lines, root)) == sorted(want, key=str)
    folder = release.last_release(spark, root)
    assert [r.year_raw for r in spark.read.parquet(f"{folder}/quarantine").collect()] == ["????"]
    assert [r.value for r in spark.read.text(f"{folder}/credits_per_year").collect()] == ["1999\t2", "2001\t1"]

    def fail(*_):
        raise OSError("made-up failure between two reports")

    with monkeypatch.context() as m:
        m.setattr(release, "write_actor_counts", fail)
        with pytest.raises(OSError):
            release.publish_release(spark, lines.limit(1), root)
    assert release.last_release(spark, root) == folder and rows(release.released_records(spark, root)) == sorted(want, key=str)
    assert rows(release.publish_release(spark, lines, root)) == sorted(want, key=str) and release.last_release(spark, root) != folder


def test_later_landings_keep_all_ids(spark, out_dir):
    root = f"{out_dir}/star"
    first = landed(spark, ["B\tT\t2001", "A\tT\t02001", "A\tT\t????", "A\tT\t2001", "A\tT\t2001"], "landing/a.tsv", "2026-01-02 00:00:00")
    early = landed(spark, ["Z\tT\t1999"], "landing/b.tsv", "2026-01-01 00:00:00")
    got = star.load_star_tables(spark, first.unionByName(early), root)
    assert rows(star.stored(spark, root, "actors")) == [(1, "Z"), (2, "A"), (3, "B")]
    assert rows(star.stored(spark, root, "films")) == [(1, "T", 1999), (2, "T", None), (3, "T", 2001)]
    assert sorted((r.actor_id, r.film_id) for r in got.collect()) == [(1, 1), (2, 2), (2, 3), (2, 3), (2, 3), (3, 3)]
    before = rows(got)
    again = landed(spark, ["B\tT\t2001"], "landing/a.tsv", "2026-01-05 00:00:00")
    later = landed(spark, ["A\tS\t5", "0\tT\t????"], "landing/c.tsv", "2026-01-05 00:00:00")
    everything = first.unionByName(early).unionByName(again)
    assert rows(star.load_star_tables(spark, everything, root)) == before
    spark.createDataFrame([(9, "stopped")], "actor_id long, actor string").write.parquet(f"{root}/actors/part=stopped")
    got = star.load_star_tables(spark, everything.unionByName(later), root)
    assert rows(star.stored(spark, root, "actors")) == [(1, "Z"), (2, "A"), (3, "B"), (4, "0")]
    assert set(before) < set(rows(got)) and sorted((r.actor_id, r.film_id) for r in got.where("file_name = 'landing/c.tsv'").collect()) == [(2, 4), (4, 2)]


def test_alerts_flag_planted_days_only(spark):
    start, found = datetime.date(2026, 1, 1), []
    for i in range(84):
        day = start + datetime.timedelta(i)
        n = 0 if i == 28 else 300 if i == 45 else (10 if day.weekday() > 4 else 100) + i % 3 * 3
        found += [(f"f{i}", k, "x", f"{day} 12:00:00") for k in range(n)]
    lines = spark.createDataFrame(found, "file_name string, byte_offset long, value string, landed_at string").selectExpr("* EXCEPT (landed_at)", "CAST(landed_at AS TIMESTAMP) AS landed_at")
    got = monitoring.landing_volume_alerts(distinct_lines(lines.unionByName(lines))).collect()
    assert len(got) == 84 and sum(r.line_count for r in got) == len(found)
    assert {(r.day - start).days: r.alert for r in got if r.alert != "normal"} == {28: "low", 45: "high"}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_titles_equal_a_full_comparison(spark):
    rng, titles = random.Random(5), {"Quiet 12 River", "Quiet 13 River", "short one", "short ones", "SHORT ONES"}
    for _ in range(60):
        title = "".join(rng.choice("ab éЖ𝄞1 ") for _ in range(rng.choice([9, 10, 11, 19, 20, 21, 35, 300])))
        for _ in range(4):
            titles.add(title)
            at = rng.randrange(len(title))
            title = title[:at] + rng.choice(["", "x", "B", title[at].upper(), title[at] + "q"]) + title[at + 1 :]
    want = []
    names = sorted(titles, key=lambda t: t.encode())
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            if abs(len(a) - len(b)) < 3 and [c for c in a if c in "0123456789"] == [c for c in b if c in "0123456789"]:
                n = edits(a.lower(), b.lower())
                if 0 < n <= 2 and n * 10 <= min(len(a), len(b)):
                    want.append((a, b, n, 2, 2))
    credits = spark.createDataFrame([(t,) for t in [*names, *names]], "title string")
    assert len(want) > 50 and rows(near_titles.title_near_matches(credits)) == sorted(want, key=str)
