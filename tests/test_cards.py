"""Cards that the SQL table function returns, against the exports and links of the same pages."""

from __future__ import annotations

import pytest

from jobtide.plans import collect

from .conftest import tables
from .pages import write_pages


@pytest.mark.parametrize("scale", ["sf0.01", "odd", None])
def test_cards_agree_with_the_board_jobs(spark, scratch, scale):
    folder = tables(scale) if scale else write_pages(spark, scratch + "/in")
    cards = collect.listing_cards(spark, folder).collect()
    links = collect.canonical_url(spark, folder).collect()
    assert sorted((r.page_id, r.position, r.source, r.url or "") for r in cards) == sorted((r.page_id, r.position, r.source, r.url or "") for r in links)
    shown = {(r.run_date, r.url, r.title, r.company) for r in cards}
    for job in (collect.wanted_export, collect.remember_export, collect.saramin_export, collect.jobkorea_export):
        assert {(r.run_date, r.url, r.title, r.company) for r in job(spark, folder).collect()} <= shown


def test_sql_reads_any_table_of_pages(spark):
    collect.register_posting_cards(spark)
    body = '{"data": [{"id": 7, "position": "SQL &amp; BI", "company": {"name": "A"}}, {"id": null}, {}]}'
    rows = spark.sql("SELECT c.* FROM {t} t, LATERAL posting_cards('wanted', t.status, t.body) c", t=spark.createDataFrame(
        [(200, body), (500, body), (200, ""), (200, body[:40]), (200, "[]"), (200, None)], "status int, body string"
    )).collect()
    assert [(r.position, r.title, r.company) for r in rows] == [(1, "SQL &amp; BI", "A"), (2, "", ""), (3, "", "")]
    assert rows[0].url.endswith("7") and rows[1].url is None
