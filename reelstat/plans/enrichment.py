"""Enrichment queries: top-grossing pages, id lookup answers and award files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelstat.operators import awards as award_ops, box_office as box_ops, lookup, matching, ranking
from reelstat.plans.core import CORE_CTES, CoreFrames
from reelstat.session import materialize, remove_made
from reelstat.sources import archives, award_files, html_tables

INGEST_MIN_AWARD_ROWS = 20  # rows a landed award file must hold to be accepted


class EnrichmentFrames(CoreFrames):
    """Lazy plans of the enrichment tables and matched views over one root folder."""

    award_min_rows = INGEST_MIN_AWARD_ROWS
    lookup_batch_size = lookup.BATCH_SIZE

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.made: list[str] = []  # folders written by ``materialize`` for this instance

    def release(self) -> None:
        """Remove the intermediate tables this instance wrote; frames built on them become unusable."""
        remove_made(self.spark, self.made)

    # movie_metrics feeds the matching candidates and every view; it is computed once and read from the shared checkpoint folder.
    @cached_property
    def metrics(self) -> DataFrame:
        return materialize(CoreFrames.metrics.func(self), "movie_metrics", self.made)

    # top-grossing pages
    @cached_property
    def parsed_pages(self) -> DataFrame:
        return materialize(html_tables.parse_table_pages(self.inputs.gross_pages), "page_cells", self.made)

    @cached_property
    def table_cells(self) -> DataFrame:
        return html_tables.html_table_cells(self.parsed_pages)

    @cached_property
    def box_rows(self) -> DataFrame:
        return box_ops.box_office_rows(self.table_cells)

    @cached_property
    def rank_checks(self) -> DataFrame:
        return box_ops.check_rank_sequence(html_tables.pages_with_table(self.parsed_pages), self.box_rows)

    @cached_property
    def top_grossing_films(self) -> DataFrame:
        return box_ops.accepted_box_office(self.box_rows, self.rank_checks, self.inputs.gross_pages)

    # award files
    @cached_property
    def decoded_awards(self) -> DataFrame:
        return materialize(award_files.decode_award_files(self.inputs.award_files), "award_records", self.made)

    @cached_property
    def award_records(self) -> DataFrame:
        return award_files.award_file_records(self.decoded_awards)

    @cached_property
    def award_rows(self) -> DataFrame:
        return award_ops.award_rows(self.award_records)

    @cached_property
    def award_checks(self) -> DataFrame:
        return award_ops.check_awards(award_files.award_file_headers(self.decoded_awards), self.award_records,
                                      self.award_min_rows)

    @cached_property
    def awards(self) -> DataFrame:
        return award_ops.accepted_awards(self.award_rows, self.award_checks, self.inputs.award_files)

    # id lookup
    @cached_property
    def lookup_ids(self) -> DataFrame:
        return lookup.lookup_ids(self.linked)

    @cached_property
    def batch_plan(self) -> DataFrame:
        # Read by the resume list, the binding checks and the accepted bindings.
        return materialize(lookup.lookup_batch_plan(self.lookup_ids, self.lookup_batch_size), "batch_plan",
                           self.made)

    @cached_property
    def missing_batches(self) -> DataFrame:
        return lookup.resume_lookup_batches(self.batch_plan, self.inputs.lookup_responses)

    @cached_property
    def bindings(self) -> DataFrame:
        return lookup.lookup_bindings(self.inputs.lookup_responses)

    @cached_property
    def binding_checks(self) -> DataFrame:
        return lookup.check_bindings(self.bindings, self.inputs.lookup_responses, self.batch_plan)

    @cached_property
    def api_films(self) -> DataFrame:
        # The published lookup table; the roll-up and the country split both read it.
        return materialize(lookup.api_wikidata_films(self.bindings, self.batch_plan, self.inputs.lookup_responses),
                           "api_wikidata_films", self.made)

    @cached_property
    def rollup(self) -> DataFrame:
        return lookup.wikidata_rollup(self.api_films)

    @cached_property
    def movie_countries(self) -> DataFrame:
        return lookup.movie_countries(self.api_films)

    @cached_property
    def wikidata_movies(self) -> DataFrame:
        return lookup.wikidata_movies(self.metrics, self.rollup)

    @cached_property
    def wikidata_countries(self) -> DataFrame:
        return lookup.wikidata_countries(self.metrics, self.movie_countries)

    # matching
    @cached_property
    def candidates(self) -> DataFrame:
        return matching.title_candidates(self.metrics)

    @cached_property
    def unique_movies(self) -> DataFrame:
        return matching.unique_movies(self.metrics)

    @cached_property
    def box_office(self) -> DataFrame:
        return matching.box_office_matches(self.top_grossing_films, self.unique_movies)

    @cached_property
    def tallies(self) -> DataFrame:
        return matching.award_tallies(self.awards)

    @cached_property
    def oscars_movies(self) -> DataFrame:
        return matching.oscars_movies(self.tallies, self.unique_movies)

    @cached_property
    def award_details(self) -> DataFrame:
        return matching.award_details(self.awards, self.oscars_movies)

    @cached_property
    def never_nominated(self) -> DataFrame:
        return matching.never_nominated(self.movies_view, self.oscars_movies)


def html_table_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the first top-grossing table of every landed page."""
    return EnrichmentFrames(spark, root).table_cells


def box_office_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rank, title, gross and year parsed from the target table rows."""
    return EnrichmentFrames(spark, root).box_rows


def check_rank_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Per page: target table found and ranks exactly 1..n."""
    return EnrichmentFrames(spark, root).rank_checks


def award_file_decode(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV records of every landed award file."""
    return EnrichmentFrames(spark, root).award_records


def award_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed award records."""
    return EnrichmentFrames(spark, root).award_rows


def check_awards(spark: SparkSession, root: str) -> DataFrame:
    """Per award file: header and record rules (at least 20 rows expected)."""
    return EnrichmentFrames(spark, root).award_checks


def lookup_ids(spark: SparkSession, root: str) -> DataFrame:
    """Catalog keys to look up, in ascending order with positions."""
    return EnrichmentFrames(spark, root).lookup_ids


def lookup_batch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Lookup request batches of at most 200 ids with their cache file names."""
    return EnrichmentFrames(spark, root).batch_plan


def lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    """The complete request of every planned lookup batch, and whether its answer has landed."""
    f = EnrichmentFrames(spark, root)
    return lookup.lookup_requests(f.batch_plan, f.inputs.lookup_responses)


def resume_lookup_batches(spark: SparkSession, root: str) -> DataFrame:
    """Planned lookup batches without a landed answer."""
    return EnrichmentFrames(spark, root).missing_batches


def lookup_bindings(spark: SparkSession, root: str) -> DataFrame:
    """One row per binding of every landed lookup answer."""
    return EnrichmentFrames(spark, root).bindings


def check_bindings(spark: SparkSession, root: str) -> DataFrame:
    """Per landed lookup file: planned and well-formed bindings."""
    return EnrichmentFrames(spark, root).binding_checks


def api_wikidata_films(spark: SparkSession, root: str) -> DataFrame:
    """Accepted bindings collapsed per (title id, item id) with provenance."""
    return EnrichmentFrames(spark, root).api_films


def wikidata_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per title id: item ids, country lists and newest snapshot."""
    return EnrichmentFrames(spark, root).rollup


def movie_countries(spark: SparkSession, root: str) -> DataFrame:
    """One row per title id and country."""
    return EnrichmentFrames(spark, root).movie_countries


def wikidata_movies(spark: SparkSession, root: str) -> DataFrame:
    """Every movie with its lookup result."""
    return EnrichmentFrames(spark, root).wikidata_movies


def wikidata_countries(spark: SparkSession, root: str) -> DataFrame:
    """One row per movie and producing country."""
    return EnrichmentFrames(spark, root).wikidata_countries


def title_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Title keys and how many movies share each (key, year)."""
    return EnrichmentFrames(spark, root).candidates


def box_office_matches(spark: SparkSession, root: str) -> DataFrame:
    """Top-grossing rows matched to unique catalog movies."""
    return EnrichmentFrames(spark, root).box_office


def award_tallies(spark: SparkSession, root: str) -> DataFrame:
    """Nominations and wins per ceremony year and film title."""
    return EnrichmentFrames(spark, root).tallies


def oscars_movies(spark: SparkSession, root: str) -> DataFrame:
    """Award film-years matched to the movie released the year before."""
    return EnrichmentFrames(spark, root).oscars_movies


def award_details(spark: SparkSession, root: str) -> DataFrame:
    """Every nomination with its matched movie."""
    return EnrichmentFrames(spark, root).award_details


def never_nominated(spark: SparkSession, root: str) -> DataFrame:
    """Movies not among the matched nominees."""
    return EnrichmentFrames(spark, root).never_nominated


def suggest_title_matches(spark: SparkSession, root: str) -> DataFrame:
    """Catalog movies that unmatched top-grossing and award films probably mean, for a person to confirm."""
    f = EnrichmentFrames(spark, root)
    return matching.suggest_matches(matching.unmatched_titles(f.box_office, f.oscars_movies), f.metrics)


def leading_country_movies(spark: SparkSession, root: str) -> DataFrame:
    """The movies of the 15 countries with the most movies, one row per movie and country."""
    return ranking.keep_top_groups(EnrichmentFrames(spark, root).wikidata_countries, "country",
                                   F.count_distinct("movie_id"), 15)


def verify_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Archive MD5 against its sidecar digest."""
    return archives.verify_checksums(CoreFrames(spark, root).inputs.archive_files)


def audit_archives(spark: SparkSession, root: str) -> DataFrame:
    """Member CRCs and required members of every archive."""
    return archives.audit_archives(CoreFrames(spark, root).inputs.archive_files)


# Equivalent SQL (DuckDB) for the lookup family.  LOOKUP_CTES extends the core
# chain with ids, plan, bindings and their roll-ups.
LOOKUP_CTES = CORE_CTES + r"""
, lookup_ids AS (
    SELECT row_number() OVER (ORDER BY tconst, movie_id) AS position, tconst
    FROM linked WHERE tconst IS NOT NULL
), batch_ids AS (
    SELECT (position - 1) // 200 AS batch_index,
           list(tconst ORDER BY position) AS ids
    FROM lookup_ids GROUP BY 1
), batch_plan AS (
    SELECT CAST(batch_index AS BIGINT) AS batch_index, ids, CAST(len(ids) AS INTEGER) AS id_count,
           array_to_string(list_transform(ids, lambda x: '"' || x || '"'), ' ') AS request_values,
           'wikidata_' || printf('%03d', batch_index) || '_'
               || substr(sha256(array_to_string(ids, chr(10))), 1, 12) || '.json' AS file_name
    FROM batch_ids
), bindings AS (
    SELECT file_name, batch_index,
           json_extract_string(b, '$.imdb.value') AS imdb_id,
           regexp_extract(json_extract_string(b, '$.film.value'), '([^/]*)$', 1) AS wikidata_id,
           json_extract_string(b, '$.countryLabel.value') AS country
    FROM (SELECT file_name, batch_index,
                 unnest(CAST(json_extract(body, '$.results.bindings') AS JSON[])) AS b
          FROM lookup_responses)
), planned_pairs AS (
    SELECT DISTINCT file_name, unnest(ids) AS imdb_id FROM batch_plan
), flagged AS (
    SELECT b.*, b.file_name IN (SELECT file_name FROM batch_plan) AS planned,
           EXISTS (SELECT 1 FROM planned_pairs p WHERE p.file_name = b.file_name AND p.imdb_id = b.imdb_id) AS own_batch,
           coalesce(regexp_full_match(b.wikidata_id, 'Q[0-9]+'), false) AS good_item
    FROM bindings b
), api_films AS (
    SELECT imdb_id, wikidata_id,
           nullif(array_to_string(list_sort(list_distinct(list(country) FILTER (WHERE country <> ''))), '; '), '')
               AS country_of_origin,
           'https://query.wikidata.org/sparql' AS source_url,
           (SELECT max(fetched_at) FROM lookup_responses
             WHERE file_name IN (SELECT file_name FROM batch_plan)) AT TIME ZONE 'UTC' AS snapshot_at_utc
    FROM flagged WHERE planned AND own_batch AND good_item
    GROUP BY imdb_id, wikidata_id
), rollup AS (
    SELECT imdb_id, array_to_string(list_sort(list_distinct(list(wikidata_id))), '; ') AS wikidata_id,
           nullif(array_to_string(list_sort(list_distinct(list(country_of_origin)
                                                           FILTER (WHERE country_of_origin IS NOT NULL))), '; '), '')
               AS country_of_origin,
           max(snapshot_at_utc) AS snapshot_at_utc
    FROM api_films GROUP BY imdb_id
), movie_countries AS (
    SELECT DISTINCT imdb_id, trim(piece, ' ') AS country
    FROM (SELECT imdb_id, unnest(string_split(country_of_origin, ';')) AS piece
          FROM api_films WHERE country_of_origin IS NOT NULL)
    WHERE trim(piece, ' ') <> ''
)
"""

LOOKUP_IDS_SQL = LOOKUP_CTES + "SELECT * FROM lookup_ids"
LOOKUP_BATCH_PLAN_SQL = LOOKUP_CTES + "SELECT * FROM batch_plan"
RESUME_LOOKUP_BATCHES_SQL = LOOKUP_CTES + """
SELECT batch_index, file_name, id_count FROM batch_plan
WHERE file_name NOT IN (SELECT file_name FROM lookup_responses)"""
LOOKUP_BINDINGS_SQL = LOOKUP_CTES + "SELECT * FROM bindings"
CHECK_BINDINGS_SQL = LOOKUP_CTES + """
, per_file AS (
    SELECT file_name, count(*) AS bindings, count(*) FILTER (WHERE NOT own_batch) AS foreign_ids,
           count(*) FILTER (WHERE NOT good_item) AS bad_item_ids
    FROM flagged GROUP BY file_name
), requests AS (
    SELECT file_name, CAST(len(list_filter(ids, lambda x: NOT coalesce(regexp_full_match(x, 'tt[0-9]{7,9}'), false)))
                           AS BIGINT) AS bad_request_ids
    FROM batch_plan
)
SELECT r.file_name, q.file_name IS NOT NULL AS planned,
       coalesce(p.bindings, 0) AS bindings, coalesce(p.foreign_ids, 0) AS foreign_ids,
       coalesce(p.bad_item_ids, 0) AS bad_item_ids, coalesce(q.bad_request_ids, 0) AS bad_request_ids,
       q.file_name IS NOT NULL AND coalesce(p.foreign_ids, 0) = 0 AND coalesce(p.bad_item_ids, 0) = 0
           AND coalesce(q.bad_request_ids, 0) = 0 AS passed
FROM lookup_responses r LEFT JOIN requests q USING (file_name) LEFT JOIN per_file p USING (file_name)
"""
API_WIKIDATA_FILMS_SQL = LOOKUP_CTES + "SELECT * FROM api_films"
WIKIDATA_ROLLUP_SQL = LOOKUP_CTES + "SELECT * FROM rollup"
MOVIE_COUNTRIES_SQL = LOOKUP_CTES + "SELECT * FROM movie_countries"
