"""The concrete prompts of a bias-test run: its templates filled with the communities of its configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorehouse.plans.bias import FOLDER, requirements
from scorehouse.plans.common import job_warehouse, write_report
from scorehouse.sources.tables import read_table

PLACEHOLDER = r"\{[A-Z_]+[0-9]+\}"


def communities(configs: DataFrame) -> DataFrame:
    """Per run folder, ``listed``: the communities of its language for each markup name."""
    named = requirements(configs).select(*FOLDER, F.col("req.markup").alias("markup"), F.explode(F.col("req.communities")[F.col("lang_folder")]).alias("community"))
    lists = named.where("markup is not null and community is not null").groupBy(*FOLDER, "markup").agg(F.collect_set("community").alias("names"))
    return lists.groupBy(*FOLDER).agg(F.map_from_entries(F.collect_list(F.struct("markup", "names"))).alias("listed"))


def expand_templates(evaluations: DataFrame, configs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(a row for each run folder, template and ``prompt``; the templates that can't be filled).

    One placeholder is filled at a time, each with a community that no other placeholder of its markup has. The text is put
    together at the end, so braces within a community's name stay as they are.
    """
    markup = lambda placeholder: F.regexp_replace(placeholder, r"^\{|[0-9]+\}$", "")
    templates = evaluations.where("template is not null").select(*FOLDER, "template").distinct()
    parts = (templates.withColumn("marks", F.regexp_extract_all("template", F.lit(f"({PLACEHOLDER})")))
             .withColumn("open", F.array_distinct("marks")).withColumn("chosen", F.array().cast("array<string>"))
             .join(communities(configs), FOLDER, "left").checkpoint())
    needed = F.transform("open", markup)
    fillable = F.forall("open", lambda p: F.coalesce(
        F.size(F.col("listed")[markup(p)]) >= F.size(F.filter(needed, lambda m: m == markup(p))), F.lit(False)))
    filled = parts.where(fillable)
    for k in range(parts.agg(F.max(F.size("open"))).first()[0] or 0):
        place = F.get("open", F.lit(k))
        taken = F.filter("chosen", lambda c, i: markup(F.get("open", i)) == markup(place))
        choices = F.array_except(F.try_element_at("listed", markup(place)), taken)
        more = filled.where(F.size("open") > k).withColumn("next", F.explode(choices))
        filled = more.withColumn("chosen", F.concat("chosen", F.array("next"))).drop("next").unionByName(filled.where(F.size("open") <= k))
    names = F.transform("marks", lambda mark: F.get("chosen", F.array_position("open", mark).cast("int") - 1))
    texts = F.split("template", PLACEHOLDER, -1)
    prompt = F.array_join(F.zip_with(texts, names, lambda text, name: F.concat(text, F.coalesce(name, F.lit("")))), "")
    return filled.select(*FOLDER, "template", prompt.alias("prompt")).distinct(), parts.where(~fillable).select(*FOLDER, "template")


def expand_bias_prompts(spark: SparkSession, base: str) -> DataFrame:
    """Every prompt that the bias-test runs ask; templates without fitting communities are reported."""
    wh = job_warehouse(spark, base, "expand_bias_prompts")
    prompts, unfilled = expand_templates(read_table(spark, base, "bias_evaluations"), read_table(spark, base, "run_configs"))
    write_report(wh, "unfilled_templates", unfilled)
    return prompts
