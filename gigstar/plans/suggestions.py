"""Suggest the stored name that an unmatched platform, region or project text probably means."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigstar.functions.text import case_key
from gigstar.sources.tables import RawTables


def suggest_names(raw: RawTables, max_edits: int = 2) -> DataFrame:
    """Per column and spelling without a stored name: how often it occurs and the nearest stored name.

    Spellings are compared without outer white space and in lower case, as in
    the key lookups, which stay as strict as they are. The nearest name needs
    the fewest characters inserted, deleted or replaced, at most ``max_edits``;
    on ties the first by code point is taken. Records are counted per spelling
    first, so each distinct spelling is compared once with the few names of
    its column.
    """
    names = {
        "platform": raw.platforms.select("platform_name"),
        "client_region": raw.regions.select("region"),
        "project_type": raw.projects.select("project_type"),
        "job_category": raw.projects.select("job_category"),
    }
    spelled = raw.jobs.select(*[case_key(c).alias(c) for c in names]).unpivot([], list(names), "column_name", "spelling")
    counts = spelled.filter("spelling is not null").groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("record_count"))
    stored = reduce(DataFrame.unionByName, [df.toDF("name").select(F.lit(c).alias("column_name"), "name") for c, df in names.items()])
    stored = stored.filter("name is not null").groupBy("column_name").agg(F.collect_set("name").alias("names"))
    compared = counts.join(F.broadcast(stored), "column_name", "left").withColumn(
        "names", F.transform("names", lambda n: F.struct(F.levenshtein(case_key(n), "spelling", max_edits).alias("edits"), n.alias("name"))))
    near = F.array_min(F.filter("names", lambda n: n["edits"] > 0))
    known = F.exists("names", lambda n: n["edits"] == 0)
    return compared.filter(~F.coalesce(known, F.lit(False))).withColumn("near", near).select(
        "column_name", "spelling", "record_count", F.col("near.name").alias("suggested_name"), F.col("near.edits").alias("edit_count"))
