"""Request text and cache file names of id-lookup batches."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def batch_request(ids: Column | str) -> Column:
    """Each id in double quotes, joined by single spaces (the request's VALUES list)."""
    c = F.col(ids) if isinstance(ids, str) else ids
    return F.array_join(F.transform(c, lambda x: F.concat(F.lit('"'), x, F.lit('"'))), " ")


def batch_file_name(index: Column | str, ids: Column | str) -> Column:
    """wikidata_<index, at least 3 digits>_<first 12 hex of SHA-256 of the newline-joined ids>.json"""
    i = F.col(index) if isinstance(index, str) else index
    c = F.col(ids) if isinstance(ids, str) else ids
    digest = F.substring(F.sha2(F.array_join(c, "\n"), 256), 1, 12)
    return F.concat(F.lit("wikidata_"), F.format_string("%03d", i), F.lit("_"), digest, F.lit(".json"))


def lookup_query(request_values: Column) -> Column:
    """The SPARQL text that asks for the item and the producing countries of each id."""
    return F.concat(
        F.lit("SELECT ?imdb ?film ?countryLabel WHERE { VALUES ?imdb { "), request_values,
        F.lit(' } ?film wdt:P345 ?imdb . OPTIONAL { ?film wdt:P495 ?country . } '
              'SERVICE wikibase:label { bd:serviceParam wikibase:language "en". } }'))


def form_encode(text: Column) -> Column:
    """Form encoding that leaves only ASCII letters, digits, '.', '-' and '_' as they are."""
    return F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
