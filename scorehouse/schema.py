"""Schemas of the warehouse tables.

The five snapshot tables (``metric_catalog``, ``element_rows``, ``tool_rows``,
``observation_rows``, ``measure_rows``) are the metric, element, tool, observation and
measure tables of the evaluation-results model; the rest are the parent, subtype and
link tables that importers create on the way.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

METRIC = "metric_catalog"
ELEMENT = "element_rows"
TOOL = "tool_rows"
OBSERVATION = "observation_rows"
MEASURE = "measure_rows"

TABLE_SCHEMAS: dict[str, str] = {
    METRIC: "metric_id bigint, name string, description string, type_spec string, family string",
    ELEMENT: "element_id bigint, name string, description string, type_spec string, project_id bigint",
    TOOL: "tool_id bigint, name string, version string, source string, licensing string",
    OBSERVATION: ("obs_id bigint, name string, description string, observer string, when_observed string, "
                  "dataset_2_id bigint, eval_id bigint, tool_id bigint"),
    MEASURE: ("measure_id bigint, metric_id bigint, observation_id bigint, measurand_id bigint, "
              "value string, unit string, error string, uncertainty double"),
    "project": "id bigint, name string, status string",
    "configuration": "id bigint, name string, description string",
    "parameter": "conf_id bigint, name string, value string",
    "evaluation": "id bigint, status string, config_id bigint, project_id bigint",
    "evaluation_source": "eval_id bigint, source string, run string, model string",
    "evaluation_element": "evaluations bigint, elements bigint",
    "dataset": "id bigint, source string, version string, licensing string, dataset_type string, datashape_id bigint",
    "model": "id bigint, pid string, data string, source string, licensing string, dataset_id bigint",
    "direct": "id bigint",
    "datashape": "id bigint, accepted_target_values string",
    "metric": "metric_id bigint, name string, description string, type_spec string",
    "derived": "id bigint, expression string",
    "derived_metric": "base_metric bigint, derived_by bigint",
    "metriccategory": "id bigint, name string, description string",
    "metriccategory_metric": "metrics bigint, category bigint",
}

# Required (NOT NULL) columns are every column of the five snapshot tables.
REQUIRED_TABLES = [TOOL, OBSERVATION, MEASURE, ELEMENT, METRIC]

# Declared enum domains.
LICENSING = ["Proprietary", "Open_source"]
ELEMENT_TYPES = ["dataset", "model", "feature"]
EVALUATION_STATUS = ["Pending", "Processing", "Done", "Archived", "Custom"]
DATASET_TYPES = ["Training", "Test", "Validation"]
PROJECT_STATUS = ["Created", "Pending", "Ready", "Closed", "Archived"]

# Foreign keys: (table, column, parent table, parent key).
FOREIGN_KEYS = [
    (MEASURE, "metric_id", METRIC, "metric_id"),
    (MEASURE, "observation_id", OBSERVATION, "obs_id"),
    (MEASURE, "measurand_id", ELEMENT, "element_id"),
    (OBSERVATION, "dataset_2_id", ELEMENT, "element_id"),
    (OBSERVATION, "tool_id", TOOL, "tool_id"),
]

ID_COLUMNS = {METRIC: "metric_id", ELEMENT: "element_id", TOOL: "tool_id", OBSERVATION: "obs_id", MEASURE: "measure_id"}


def schemas() -> dict[str, StructType]:
    return {name: StructType.fromDDL(ddl) for name, ddl in TABLE_SCHEMAS.items()}
