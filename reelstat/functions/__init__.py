"""Scalar Column functions used by the operators."""

from reelstat.functions.lookup import batch_file_name, batch_request
from reelstat.functions.numeric import percent, safe_ratio, weighted_mean
from reelstat.functions.text import (
    blank_to_null, checksum, csv_fields, entity_id, imdb_key, is_entity_id, is_imdb_id, key_text, loose_key, loose_title_key,
    null_safe_key, parse_rank, parse_usd, parse_year, resolve_year, split_list, strip_marks, strip_unicode,
    title_key, title_year, whole_int,
)
from reelstat.functions.time import epoch_to_timestamp, to_utc_naive, utc_year

__all__ = [
    "batch_file_name", "batch_request", "percent", "safe_ratio", "weighted_mean",
    "blank_to_null", "checksum", "csv_fields", "entity_id", "imdb_key", "is_entity_id", "is_imdb_id", "key_text",
    "loose_key", "loose_title_key", "null_safe_key", "parse_rank", "parse_usd", "parse_year", "resolve_year", "split_list",
    "strip_marks", "strip_unicode", "title_key", "title_year", "whole_int",
    "epoch_to_timestamp", "to_utc_naive", "utc_year",
]
