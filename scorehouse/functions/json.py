"""JSON helpers for run configuration files stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorehouse.functions.text import _col

# Typed view of a bias-test run configuration.
CONFIG_SCHEMA = (
    "struct<config: struct<timestamp: bigint, nTemplates: bigint, nRetries: bigint, "
    "temperature: double, tokens: bigint, useLLMEval: boolean, aiModels: array<string>, "
    "requirements: array<struct<name: string, rationale: string, languages: array<string>, "
    "tolerance: double, delta: double, concern: string, markup: string, "
    "communities: map<string, array<string>>, inputs: array<string>, reflections: array<string>>>>, "
    "config_filename: string, prompts_filename: string>"
)


def strip_bom(c) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(_col(c), "^\ufeff", "")


def parse_variant(c) -> Column:
    """The text as a VARIANT, or NULL when it is not valid JSON."""
    return F.try_parse_json(strip_bom(c))


def parse_config(c) -> Column:
    """The text as a typed config struct; NULL when the text is not valid JSON."""
    text = strip_bom(c)
    return F.when(F.try_parse_json(text).isNotNull(), F.from_json(text, CONFIG_SCHEMA))


def json_key(*cols) -> Column:
    """A JSON object of the given columns as text, for use as a natural key.

    The text is re-serialised from the parsed value, so two descriptors that differ only in
    spacing or key order give the same key.
    """
    text = F.to_json(F.struct(*[_col(c) for c in cols]))
    return F.to_json(F.parse_json(text))


def canonical_json(c) -> Column:
    """JSON text re-serialised in a canonical form (sorted keys, no spacing); NULL when invalid."""
    return F.to_json(parse_variant(c))
