"""Id lookup: request ids, batch plan, landed answers, checks and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from reelstat.functions import batch_file_name, batch_request, entity_id, is_entity_id, is_imdb_id, null_safe_key
from reelstat.functions.lookup import form_encode, lookup_query
from reelstat.operators.ordering import with_global_position

BATCH_SIZE = 200
LOOKUP_SERVICE_URL = "https://query.wikidata.org/sparql"

BINDINGS_SCHEMA = T.StructType([
    T.StructField("results", T.StructType([
        T.StructField("bindings", T.ArrayType(T.StructType([
            T.StructField("imdb", T.StructType([T.StructField("value", T.StringType())])),
            T.StructField("film", T.StructType([T.StructField("value", T.StringType())])),
            T.StructField("countryLabel", T.StructType([T.StructField("value", T.StringType())])),
        ]))),
    ])),
])


def lookup_ids(metrics: DataFrame, limit: int | None = None) -> DataFrame:
    """Non-NULL catalog keys in ascending code-point order with 1-based positions.

    Repeated keys are kept.  ``movie_id`` breaks ties so positions are
    stable between runs.
    """
    ids = metrics.where(F.col("tconst").isNotNull()).select("tconst", "movie_id")
    ranked = with_global_position(ids, [F.col("tconst").asc(), F.col("movie_id").asc()])
    if limit is not None:
        ranked = ranked.where(F.col("position") <= F.lit(limit))
    return ranked.select("position", "tconst")


def lookup_batch_plan(ids: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Cut positioned ids into batches of at most ``batch_size`` (1 to 200).

    Each batch is one group of at most 200 rows, so collecting it is bounded.
    """
    if not 1 <= batch_size <= 200:
        raise ValueError("batch_size must be between 1 and 200")
    batched = ids.withColumn("batch_index", F.floor((F.col("position") - 1) / F.lit(batch_size)).cast("long"))
    grouped = batched.groupBy("batch_index").agg(
        F.array_sort(F.collect_list(F.struct("position", "tconst"))).alias("_items"))
    with_ids = grouped.select("batch_index", F.transform("_items", lambda x: x["tconst"]).alias("ids"))
    return with_ids.select(
        "batch_index", "ids",
        F.size("ids").alias("id_count"),
        batch_request("ids").alias("request_values"),
        batch_file_name("batch_index", "ids").alias("file_name"),
    )


def lookup_requests(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """The query and request URL of each planned batch, and whether its answer has landed.

    A batch with a malformed id has neither.  Nothing is sent.
    """
    landed = responses.select("file_name").distinct().withColumn("landed", F.lit(True))
    query = F.when(F.forall("ids", is_imdb_id), lookup_query(F.col("request_values")))
    url = F.concat(F.lit(f"{LOOKUP_SERVICE_URL}?query="), form_encode(query), F.lit("&format=json"))
    return plan.join(landed, "file_name", "left").select(
        "batch_index", "file_name", F.coalesce("landed", F.lit(False)).alias("landed"), query.alias("query"),
        url.alias("request_url"))


def resume_lookup_batches(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned batches without a landed answer file (what a resumed run requests)."""
    landed = responses.select("file_name")
    return plan.join(landed, "file_name", "left_anti").select("batch_index", "file_name", "id_count")


def lookup_bindings(responses: DataFrame) -> DataFrame:
    """One row per binding of each landed answer: title id, item id, optional country."""
    parsed = responses.select("file_name", "batch_index",
                              F.from_json("body", BINDINGS_SCHEMA).alias("_doc"))
    exploded = parsed.select("file_name", "batch_index", F.explode("_doc.results.bindings").alias("_b"))
    return exploded.select(
        "file_name", "batch_index",
        F.col("_b.imdb.value").alias("imdb_id"),
        entity_id(F.col("_b.film.value")).alias("wikidata_id"),
        F.col("_b.countryLabel.value").alias("country"),
    )


def merge_binding_batches(*parts: DataFrame) -> DataFrame:
    """Bindings of whole and split batches together; collapsing removes the repeats."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _planned_ids(plan: DataFrame) -> DataFrame:
    """Distinct (file_name, id) pairs of the plan; each batch holds at most 200 ids."""
    return plan.select("file_name", F.explode(F.array_distinct("ids")).alias("imdb_id")).withColumn("_in_batch", F.lit(True))


def classify_bindings(bindings: DataFrame, plan: DataFrame) -> DataFrame:
    """Bindings with flags: planned file, id of its own batch, well-formed item id, reason."""
    planned_files = plan.select("file_name", F.lit(True).alias("_planned"))
    # A deterministic salt (a hash of the binding) keeps task retries repeatable.
    salted = bindings.withColumn("_k", null_safe_key("imdb_id", F.xxhash64("file_name", "wikidata_id", "country")))
    pairs = _planned_ids(plan).withColumnRenamed("imdb_id", "_k")
    flagged = (salted.join(planned_files, "file_name", "left")
               .join(pairs, ["file_name", "_k"], "left")
               .drop("_k"))
    own = F.coalesce(F.col("_in_batch"), F.lit(False))
    good_item = is_entity_id("wikidata_id")
    planned = F.coalesce(F.col("_planned"), F.lit(False))
    reason = (F.when(~planned, "unplanned_file")
              .when(~own, "foreign_id")
              .when(~good_item, "bad_item_id"))
    return flagged.select(
        "file_name", "batch_index", "imdb_id", "wikidata_id", "country",
        planned.alias("planned"), own.alias("own_batch"), good_item.alias("good_item"), reason.alias("reason"))


def check_bindings(bindings: DataFrame, responses: DataFrame, plan: DataFrame) -> DataFrame:
    """Per landed answer file: planned, binding count, foreign ids, bad item ids, bad request ids."""
    flagged = classify_bindings(bindings, plan)
    per_file = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("bindings"),
        F.count_if(~F.col("own_batch")).alias("foreign_ids"),
        F.count_if(~F.col("good_item")).alias("bad_item_ids"),
    )
    bad_requests = plan.select(
        "file_name",
        F.size(F.filter("ids", lambda x: ~is_imdb_id(x))).cast("long").alias("bad_request_ids"),
        F.lit(True).alias("planned"))
    out = (responses.select("file_name")
           .join(bad_requests, "file_name", "left")
           .join(per_file, "file_name", "left"))
    planned = F.coalesce(F.col("planned"), F.lit(False))
    zero = F.lit(0).cast("long")
    cols = {
        "bindings": F.coalesce(F.col("bindings"), zero),
        "foreign_ids": F.coalesce(F.col("foreign_ids"), zero),
        "bad_item_ids": F.coalesce(F.col("bad_item_ids"), zero),
        "bad_request_ids": F.coalesce(F.col("bad_request_ids"), zero),
    }
    return out.select(
        "file_name", planned.alias("planned"),
        *[v.alias(k) for k, v in cols.items()],
        (planned & (cols["foreign_ids"] == 0) & (cols["bad_item_ids"] == 0)
         & (cols["bad_request_ids"] == 0)).alias("passed"),
    )


def quarantined_bindings(bindings: DataFrame, plan: DataFrame) -> DataFrame:
    """Bindings that are not published, with their file name and reason."""
    flagged = classify_bindings(bindings, plan)
    return flagged.where(F.col("reason").isNotNull()).select(
        "file_name", "batch_index", "imdb_id", "wikidata_id", "country", "reason")


def joined_country_list(values) -> F.Column:
    """Distinct non-empty values sorted by code point and joined by '; ', NULL when none."""
    return F.nullif(F.array_join(F.array_sort(F.collect_set(values)), "; "), F.lit(""))


def api_wikidata_films(bindings: DataFrame, plan: DataFrame, responses: DataFrame,
                       source_url: str = LOOKUP_SERVICE_URL) -> DataFrame:
    """One row per (title id, item id) of accepted bindings with sorted countries and provenance.

    The snapshot time is the newest fetch time over the planned files; it is
    a scalar subquery, computed once and shipped as a literal, so no join or
    broadcast of a growing table is needed.
    """
    accepted = classify_bindings(bindings, plan).where(F.col("reason").isNull())
    planned_responses = responses.join(plan.select("file_name"), "file_name", "left_semi")
    snapshot = planned_responses.select(F.max("fetched_at")).scalar()
    country = F.when(F.col("country") != "", F.col("country"))
    return (accepted.groupBy("imdb_id", "wikidata_id")
            .agg(joined_country_list(country).alias("country_of_origin"))
            .select("imdb_id", "wikidata_id", "country_of_origin",
                    F.lit(source_url).alias("source_url"), snapshot.alias("snapshot_at_utc")))


def wikidata_rollup(api: DataFrame) -> DataFrame:
    """Per title id: sorted distinct item ids, distinct whole country lists, newest snapshot."""
    return api.groupBy("imdb_id").agg(
        F.array_join(F.array_sort(F.collect_set("wikidata_id")), "; ").alias("wikidata_id"),
        joined_country_list(F.col("country_of_origin")).alias("country_of_origin"),
        F.max("snapshot_at_utc").alias("snapshot_at_utc"),
    )


def movie_countries(api: DataFrame) -> DataFrame:
    """One row per distinct (title id, country) from the '; '-joined lists."""
    pieces = api.where(F.col("country_of_origin").isNotNull()).select(
        "imdb_id", F.explode(F.split("country_of_origin", ";", -1)).alias("_piece"))
    trimmed = pieces.select("imdb_id", F.btrim(F.col("_piece"), F.lit(" ")).alias("country"))
    return trimmed.where(F.col("country") != "").distinct()


def wikidata_movies(metrics: DataFrame, rollup: DataFrame) -> DataFrame:
    """Every movie with its looked-up item ids and countries (NULL where none)."""
    left = metrics.withColumn("_k", null_safe_key("tconst", "movie_id"))
    right = rollup.select(F.col("imdb_id").alias("_k"), "wikidata_id", "country_of_origin", "snapshot_at_utc")
    return left.join(right, "_k", "left").select(
        "movie_id", "title", "release_year", "movielens_rating_count", "movielens_average_rating",
        "imdb_vote_count", "imdb_average_rating", "wikidata_id", "country_of_origin", "snapshot_at_utc")


def wikidata_countries(metrics: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per movie and producing country, with the movie's number of countries.

    The window is partitioned by movie, so each group holds one movie's
    countries (a small, bounded set).
    """
    joined = metrics.where(F.col("tconst").isNotNull()).join(
        countries.withColumnRenamed("imdb_id", "tconst"), "tconst", "inner")
    return joined.select(
        "movie_id", "country",
        F.count(F.lit(1)).over(Window.partitionBy("movie_id")).alias("movie_country_count"),
        "movielens_rating_count", "movielens_average_rating", "imdb_vote_count", "imdb_average_rating")
