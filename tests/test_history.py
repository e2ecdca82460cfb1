"""Site versions, the change feed and the refresh of published tables after a new pull."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from limnos.functions.parsing import month_start
from limnos.operators import changes, cleaning, summaries
from limnos.operators.sites import SITE_COLUMNS, site_master_columns
from limnos.plans import build, refresh, reporting
from limnos.plans.catalog import dataset_path, raw_results, raw_sites
from limnos.session import new_run_dir
from limnos.sources.raw import RESULT_REQUIRED, read_raw_sites
from limnos.sources.tables import read_parquet_table
from tests.conftest import tables


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def reference_history(spark, folder: str) -> dict[str, list[tuple]]:
    """Per site, its versions as (content, from, to)."""
    raw = read_raw_sites(raw_sites(spark, tables(folder)), keep=("retrieved_at",)).where("site_id IS NOT NULL")
    master = site_master_columns(raw, keep=("retrieved_at", "analyte", "source_file", "line_no")).collect()
    rank = {"nitrate": 0, "ortho": 1}
    delivered: dict[tuple, tuple] = {}
    for row in sorted(master, key=lambda r: (rank.get(r.analyte, 2), r.analyte, r.source_file, r.line_no), reverse=True):
        delivered[row.site_id, row.retrieved_at] = tuple(row[c] for c in SITE_COLUMNS)
    versions: dict[str, list] = {}
    for (site, time), content in sorted(delivered.items(), key=lambda item: item[0]):
        mine = versions.setdefault(site, [])
        if not mine or mine[-1][0] != content:
            if mine:
                mine[-1][2] = time
            mine.append([content, time, None])
    return versions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_history_and_results_as_of_equal_brute_force(spark, folder):
    versions = reference_history(spark, folder)
    expected = [(*content, start, end) for mine in versions.values() for content, start, end in mine]
    found = build.site_history(spark, tables(folder))
    assert rows_of(found) == sorted(expected, key=str)
    assert any(len(mine) > 1 for mine in versions.values())
    assert rows_of(read_parquet_table(spark, dataset_path(spark, tables(folder), "tables", "site_history"))) == rows_of(found)

    joined = reporting.results_with_site_as_of(spark, tables(folder))
    results = cleaning.build_results(raw_results(spark, tables(folder)), keep=("retrieved_at",)).collect()
    wanted = []
    for row in results:
        valid = [v for v in versions.get(row.site_id, []) if v[1] <= row.retrieved_at and (v[2] is None or v[2] > row.retrieved_at)]
        content, start, _ = valid[0] if valid else ((None,) * len(SITE_COLUMNS), None, None)
        values = {**row.asDict(), **dict(zip(SITE_COLUMNS[1:], content[1:])), "site_valid_from": start}
        wanted.append(tuple(values[c] for c in joined.columns))
    assert rows_of(joined) == sorted(wanted, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_feed_leads_from_state_to_state(spark, folder):
    raw = raw_results(spark, tables(folder))
    content = lambda row: tuple(row[c] for c in ("result_id", *changes.CONTENT_COLUMNS))
    feed: dict = {}
    for row in build.results_change_feed(spark, tables(folder)).collect():
        assert feed.setdefault(row.changed_at, {}).setdefault(row.result_id, row) is row
    state: dict = {}
    for time in sorted(r[0] for r in raw.select("retrieved_at").distinct().collect()):
        after = {row.result_id: content(row) for row in cleaning.merge_results_latest(raw.where(F.col("retrieved_at") <= F.lit(time))).collect()}
        expected = {}
        for key in state.keys() | after.keys():
            if state.get(key) != after.get(key):
                kind = "insert" if key not in state else "delete" if key not in after else "update"
                expected[key] = (kind, after.get(key) or state[key])
        assert {key: (row.change_type, content(row)) for key, row in feed.get(time, {}).items()} == expected
        state = after


def test_a_pull_renews_only_the_months_it_touches(spark, monkeypatch):
    raw = raw_results(spark, tables("sf0.001"))
    newest = F.lit(raw.agg(F.max("retrieved_at")).first()[0])
    old, pull = raw.where(F.col("retrieved_at") < newest), raw.where(F.col("retrieved_at") == newest)
    folder = new_run_dir(spark, f"refresh-{uuid.uuid4().hex}")
    refresh.take_pull(spark, old, folder)
    before = rows_of(refresh.published_monthly(spark, folder))

    # The run stops after the monthly summary is written; the next one starts again.
    write = refresh.upsert_batch

    def stop_at_results(updates, number, path, *more):
        if path.endswith("/results"):
            raise InterruptedError
        write(updates, number, path, *more)

    monkeypatch.setattr(refresh, "upsert_batch", stop_at_results)
    with pytest.raises(InterruptedError):
        refresh.take_pull(spark, pull, folder)
    monkeypatch.setattr(refresh, "upsert_batch", write)
    touched = refresh.take_pull(spark, pull, folder)

    merged = cleaning.merge_results_latest(raw)
    assert rows_of(refresh.published_results(spark, folder)) == rows_of(merged)
    after = rows_of(refresh.published_monthly(spark, folder))
    assert after == rows_of(summaries.agg_month(merged))
    assert [row for row in after if row[2] not in touched] == [row for row in before if row[2] not in touched]
    feed = changes.results_change_feed(raw).where(F.col("changed_at") == newest)
    assert {r[0] for r in feed.select(month_start("sample_date")).distinct().collect()} - {None} <= set(touched)

    monkeypatch.setattr(refresh, "upsert_batch", lambda *arguments: pytest.fail("nothing has changed"))
    assert refresh.take_pull(spark, pull, folder) == []


def test_latest_versions_are_found_without_reading_comments(spark, tmp_path, capsys):
    texts = {source: F.lit("1") for source in RESULT_REQUIRED}
    made = spark.range(3).select(
        F.lit("nitrate").alias("analyte"), F.lit("f").alias("source_file"), F.col("id").alias("line_no"),
        F.timestamp_seconds("id").alias("retrieved_at"), *[c.alias(name) for name, c in texts.items()],
        F.lit("a long comment made up for this test").alias("result_comment_text"),
    )
    made.write.parquet(f"{tmp_path}/raw")
    versions = changes.pulled_versions(spark.read.parquet(f"{tmp_path}/raw"))
    assert [(row.result_id, row.retrieved_at.second) for row in versions.collect()] == [("1", 2)]
    capsys.readouterr()
    versions.explain()
    plan = capsys.readouterr().out
    assert "detection_limit_value" in plan and "result_comment_text" not in plan
