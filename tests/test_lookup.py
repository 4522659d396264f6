import os

import pytest

from reelstat.plans import enrichment
from tests.compare import assert_same_rows, spark_rows

CASES = [
    (enrichment.lookup_ids, enrichment.LOOKUP_IDS_SQL),
    (enrichment.lookup_batch_plan, enrichment.LOOKUP_BATCH_PLAN_SQL),
    (enrichment.resume_lookup_batches, enrichment.RESUME_LOOKUP_BATCHES_SQL),
    (enrichment.lookup_bindings, enrichment.LOOKUP_BINDINGS_SQL),
    (enrichment.check_bindings, enrichment.CHECK_BINDINGS_SQL),
    (enrichment.api_wikidata_films, enrichment.API_WIKIDATA_FILMS_SQL),
    (enrichment.wikidata_rollup, enrichment.WIKIDATA_ROLLUP_SQL),
    (enrichment.movie_countries, enrichment.MOVIE_COUNTRIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookup_matches_sql(spark, scale, query, sql):
    from tests.compare import data_root, duck
    root = data_root(scale)
    assert_same_rows(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("query", [
    enrichment.lookup_ids, enrichment.lookup_batch_plan, enrichment.resume_lookup_batches, enrichment.check_bindings,
    enrichment.api_wikidata_films, enrichment.wikidata_rollup, enrichment.movie_countries])
def test_lookup_needs_no_ratings(spark, small_root, tmp_path, query):
    for name in os.listdir(small_root):
        if name != "film_ratings.parquet":
            (tmp_path / name).symlink_to(os.path.join(small_root, name))
    assert spark_rows(query(spark, str(tmp_path))) == spark_rows(query(spark, small_root))
