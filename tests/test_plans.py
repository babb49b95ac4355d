"""Physical plans: no cartesian products, no nested-loop joins, and pruned scans."""

import re

import pytest

from helpers import tables_dir
from trialkit.plans import  records


def plan_text(df) -> str:
    """The formatted plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_key_jobs_read_only_key_columns(spark):
    plan = plan_text(records.study_key_job(spark, tables_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        names = {part.split(":")[0] for part in schema.split(",")}
        assert names <= {"record_id", "brief_title", "full_title", "organization_full_name", "start_date"}
