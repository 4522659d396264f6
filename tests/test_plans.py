"""Physical-plan properties that matter on large inputs."""

import pytest

from reelstat.plans import checks, dashboard, enrichment


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


QUERIES = [ enrichment.wikidata_countries, enrichment.oscars_movies,
           dashboard.kpi_cards, dashboard.most_awarded, checks.check_keys]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_row_at_a_time_python(spark, small_root, query):
    text = plan_text(query(spark, small_root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
