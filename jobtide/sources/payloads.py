"""Landed raw payloads: validity, quarantine and JSON unpacking.

``landed_pages`` holds every fetch of the collectors: search-result pages,
posting details and embedded description frames, as JSON or HTML text. A
fetch is good when its status is 200, its body is not empty and, for JSON
boards, the body is one well-formed JSON value. Repeated fetches of a page
carry the same ``page_id`` and identical content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema
from pyspark import cloudpickle

from . import html as html_extract
from .html import PAGE_COLUMNS, PARSED_SCHEMA, parse_batches

# The extractor module travels with the task (pickled by value), so executors
# need no separate installation of this package to parse pages.
cloudpickle.register_pickle_by_value(html_extract)
from .tables import read_table

JSON_BOARDS = (schema.WANTED, schema.REMEMBER, schema.SARAMIN)

WANTED_LIST = (
    "links struct<next:string>, data array<struct<id:bigint, position:string, company:struct<name:string>, "
    "address:struct<location:string, district:string>, due_time:string>>"
)
WANTED_DETAIL = (
    "data struct<job:struct<detail:struct<main_tasks:string, requirements:string, preferred_points:string>, "
    "skill_tags:array<struct<title:string>>, annual_from:bigint, annual_to:bigint, "
    "address:struct<location:string, district:string>, employment_type:string, "
    "company:struct<industry_name:string>>>"
)
REMEMBER_LIST = (
    "meta struct<total_count:bigint>, data array<struct<id:bigint, title:string, organization:struct<name:string>, "
    "industries:array<struct<name:string>>, addresses:array<struct<address_level1:string, address_level2:string>>, "
    "min_experience:bigint, max_experience:bigint, min_salary:bigint, max_salary:bigint, ends_at:string, "
    "job_description:string, qualifications:string, preferred_qualifications:string, "
    "job_categories:array<struct<level1:string, level2:string>>>>"
)
SARAMIN_WRAPPER = "count string, innerHTML string"


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_pages")


def _is_json(body: Column) -> Column:
    """The text is exactly one JSON value: put before a marker in an array, it makes two elements."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit(',"~end"]'))) == 2, F.lit(False))


def bad_reason(source: Column, status: Column, body: Column) -> Column:
    """First failing check of a fetch, null for a good one."""
    return (
        F.when(status != F.lit(200), F.lit("status"))
        .when(F.coalesce(body, F.lit("")) == F.lit(""), F.lit("empty"))
        .when(source.isin(*JSON_BOARDS) & ~_is_json(body), F.lit("invalid_json"))
    )


def with_validity(pages: DataFrame) -> DataFrame:
    return pages.withColumn("valid", bad_reason(F.col("source"), F.col("status"), F.col("body")).isNull())


def good_pages(pages: DataFrame, source: str | None = None, kind: str | None = None) -> DataFrame:
    """Valid fetches (filters on source and kind reach the Parquet scan)."""
    if source is not None:
        pages = pages.where(F.col("source") == F.lit(source))
    if kind is not None:
        pages = pages.where(F.col("kind") == F.lit(kind))
    return pages.where(bad_reason(F.col("source"), F.col("status"), F.col("body")).isNull())


def quarantine(pages: DataFrame) -> DataFrame:
    """Bad fetches with their reason, each page once."""
    bad = pages.select(
        "page_id", "run_date", "source", "kind", bad_reason(F.col("source"), F.col("status"), F.col("body")).alias("reason")
    ).where(F.col("reason").isNotNull())
    return bad.dropDuplicates(["page_id"])


def distinct_pages(df: DataFrame) -> DataFrame:
    """Each page once (repeated fetches are identical). Apply after projecting the body away."""
    return df.dropDuplicates(["page_id"])


# ------------------------------------------------------------------ JSON boards
def wanted_items(pages: DataFrame) -> DataFrame:
    """One row per item of valid wanted list pages, with its 1-based position."""
    lists = good_pages(pages, schema.WANTED, "list").select(
        "page_id", "run_date", "keyword", "keyword_rank", "page", "fetched_at", F.from_json("body", WANTED_LIST).alias("j")
    )
    return lists.select(
        "page_id", "run_date", "keyword", "keyword_rank", "page", "fetched_at", F.posexplode("j.data").alias("pos", "item")
    ).withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")


def wanted_details(pages: DataFrame) -> DataFrame:
    """Valid wanted detail pages with their parsed job payload."""
    return good_pages(pages, schema.WANTED, "detail").select(
        "page_id", "run_date", "posting_id", F.from_json("body", WANTED_DETAIL).alias("j")
    ).select("page_id", "run_date", "posting_id", F.col("j.data.job").alias("job"))


def remember_items(pages: DataFrame) -> DataFrame:
    lists = good_pages(pages, schema.REMEMBER, "list").select(
        "page_id", "run_date", "keyword", "keyword_rank", "page", "fetched_at", F.from_json("body", REMEMBER_LIST).alias("j")
    )
    return lists.select(
        "page_id", "run_date", "keyword", "keyword_rank", "page", "fetched_at", F.posexplode("j.data").alias("pos", "item")
    ).withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")


# ------------------------------------------------------------------ HTML boards
def parsed_html(pages: DataFrame, source: str | None = None, kind: str | None = None) -> DataFrame:
    """Valid saramin and jobkorea pages with their extracted elements (one Python pass).

    Pages of other boards and kinds than ``source`` and ``kind`` are left out by the scan.

    Only page metadata and the HTML cross into Python; saramin cards are read
    from the JSON wrapper's ``innerHTML`` first.
    """
    good = good_pages(pages.where(F.col("source").isin(schema.SARAMIN, schema.JOBKOREA)), source, kind)
    html = F.when(
        F.col("source") == F.lit(schema.SARAMIN), F.from_json("body", SARAMIN_WRAPPER)["innerHTML"]
    ).otherwise(F.col("body"))
    slim = good.select(*PAGE_COLUMNS, F.coalesce(html, F.lit("")).alias("html"))
    # Repeated fetches parse identically; keep one per page after the parse,
    # so the shuffle carries extracted fields instead of page bodies.
    return slim.mapInPandas(parse_batches, PARSED_SCHEMA).dropDuplicates(["page_id"])
