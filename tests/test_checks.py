import pytest

from reelstat.plans import checks
from tests.compare import assert_same_rows, data_root, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_index_matches_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(checks.landed_snapshot_index(spark, root), duck(root), checks.LANDED_SNAPSHOT_INDEX_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_gate_matches_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(checks.core_quality_gate(spark, root), duck(root), checks.QUALITY_GATE_SQL)


def test_reconcile_reports_unknown_movie_ids(spark, small_root):
    rows = {r.check_name: r for r in checks.reconcile_tables(spark, small_root).collect()}
    assert len(rows) == 7
    assert not rows["overview_vs_fact"].passed
    assert all(r.passed for n, r in rows.items() if n != "overview_vs_fact")


def test_missing_inputs_and_headers(spark, small_root):
    missing = checks.missing_inputs(spark, small_root).collect()
    assert all(r.source in ("archive_files", "lookup_responses") for r in missing)
    heads = checks.check_headers(spark, small_root).collect()
    assert {r.source for r in heads} == {"archive_files", "award_files"}


def test_enrichment_report_row(spark, small_root):
    row = checks.enrichment_report(spark, small_root).first()
    assert row.wikidata_requested_ids == row.wikidata_matched_ids + row.wikidata_unmatched_ids
    assert row.wikidata_batch_size == 200
    assert all(k.split("/")[0] in ("gross_pages", "lookup_responses", "award_files") for k in row.snapshot_sha256)
