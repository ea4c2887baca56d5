"""Collection jobs over landed payloads.

The collectors' live fetching is outside this library; what remains is data
work over the fetched pages, expressed as Spark jobs: validating and
quarantining payloads, unpacking result pages, building the four board
exports, deciding which pages a collector would have read, and running a
whole daily collection through the curation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema
from ..functions import enrich
from ..functions.rules import RuleBook
from ..operators import dedup
from ..sources import boards, payloads
from ..sources.cards import register_posting_cards
from . import curate as cur

# Page caps of the collectors per search word (wanted stops by item count instead).
PAGE_CAPS = {schema.SARAMIN: 5, schema.JOBKOREA: 3, schema.REMEMBER: 3}
# Raw items after which the wanted collector stops reading a search word.
WANTED_ITEM_CAP = 500
# Most pages of one search word any collector can read.
MAX_PAGES_PER_WORD = max(WANTED_ITEM_CAP, *PAGE_CAPS.values())
# Interface labels that carry the company-name class on jobkorea result pages.
BOILERPLATE_LABELS = ("연관검색어", "전문채용관", "파워링크", "최근 검색어", "Skip to main content")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.landed(spark, tables_dir)


def _parsed(spark: SparkSession, tables_dir: str, source: str, kind: str) -> DataFrame:
    return payloads.parsed_html(_pages(spark, tables_dir), source, kind)


# ------------------------------------------------------------------ validation
def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed or unparseable fetches with the first failing check."""
    return payloads.quarantine(_pages(spark, tables_dir))


def publish_quarantine(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> None:
    """Write bad fetches to the ``quarantine`` table and good ones to ``pages`` (read by the export jobs)."""
    from ..sources.warehouse import Warehouse

    wh = Warehouse(spark, warehouse_dir)
    pages = _pages(spark, tables_dir)
    reason = payloads.bad_reason(F.col("source"), F.col("status"), F.col("body"))
    tagged = pages.withColumn("reason", reason)
    dates = [r.run_date for r in pages.select("run_date").distinct().collect()]
    wh.write_runs("quarantine", tagged.where(F.col("reason").isNotNull()).dropDuplicates(["page_id"]), keys=dates)
    wh.write_runs("pages", tagged.where(F.col("reason").isNull()).drop("reason"), keys=dates)


def unpack_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item count, next-page marker and reported total of every result page."""
    pages = _pages(spark, tables_dir).where(F.col("kind") == F.lit("list"))
    return _unpacked(pages, payloads.parsed_html(pages).select("page_id", _html_items()))


def _html_items() -> Column:
    ids = F.filter(F.transform("links", lambda l: l["raw_id"]), lambda i: i.rlike("^[0-9]+$"))
    cards = F.when(F.col("source") == F.lit(schema.SARAMIN), F.size("cards"))
    return cards.otherwise(F.size(F.array_distinct(ids))).alias("_html_items")


def _unpacked(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Facts of result pages; ``parsed`` holds (page_id, _html_items) of HTML pages, and columns to add."""
    valid = payloads.bad_reason(F.col("source"), F.col("status"), F.col("body")).isNull()
    src = F.col("source")
    body = F.col("body")
    data_len = F.json_array_length(F.get_json_object(body, "$.data"))
    meta = pages.select(
        "page_id",
        "run_date",
        "source",
        "keyword",
        "page",
        valid.alias("valid"),
        F.when(src.isin(schema.WANTED, schema.REMEMBER), F.coalesce(data_len, F.lit(0))).alias("_json_items"),
        F.when(src == F.lit(schema.WANTED), F.get_json_object(body, "$.links.next").isNotNull()).alias("_has_next"),
        F.when(
            src == F.lit(schema.SARAMIN), F.replace(F.get_json_object(body, "$.count"), F.lit(","), F.lit("")).try_cast("long")
        )
        .when(src == F.lit(schema.REMEMBER), F.get_json_object(body, "$.meta.total_count").try_cast("long"))
        .alias("_total"),
    ).dropDuplicates(["page_id"])
    out = meta.join(parsed, "page_id", "left")
    return out.select(
        "page_id",
        "run_date",
        "source",
        "keyword",
        F.col("page").cast("int"),
        "valid",
        F.when(F.col("valid"), F.coalesce("_json_items", "_html_items", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("items"),
        F.when(F.col("valid"), F.col("_has_next")).alias("has_next"),
        F.when(F.col("valid"), F.col("_total")).cast("long").alias("total_count"),
        *[c for c in parsed.columns if c not in ("page_id", "_html_items")],
    )


# ------------------------------------------------------------------ board exports
EXPORT_COLUMNS = {
    schema.WANTED: ("run_date", "url", "job_label", "title", "company", "industry", "location", "skills", "experience",
                    "employment_type", "salary", "deadline", "description", "crawled_at"),
    schema.REMEMBER: ("run_date", "url", "keyword", "job_label", "title", "company", "industry", "location", "skills",
                      "experience", "salary", "deadline", "description"),
    schema.SARAMIN: ("run_date", "url", "keyword", "title", "company", "location", "experience", "employment_type",
                     "skills", "deadline"),
    schema.JOBKOREA: ("run_date", "url", "keyword", "title", "company", "location", "experience", "employment_type",
                      "salary", "skills", "deadline", "description"),
}


def board_exports(spark: SparkSession, tables_dir: str, book: RuleBook | None = None) -> dict[str, DataFrame]:
    """The four board exports of every run date, with their search-order columns."""
    book = book or RuleBook.load(spark, tables_dir)
    pages = _pages(spark, tables_dir)
    # Parsed pages feed the saramin cards and the jobkorea lists, details and frames.
    parsed = payloads.parsed_html(pages).persist(StorageLevel.MEMORY_AND_DISK)
    return {
        schema.WANTED: boards.wanted_export(pages, book),
        schema.SARAMIN: boards.saramin_export(parsed, book),
        schema.JOBKOREA: boards.jobkorea_export(parsed, book),
        schema.REMEMBER: boards.remember_export(pages, book),
    }


def _export(spark: SparkSession, tables_dir: str, board: str) -> DataFrame:
    book = RuleBook.load(spark, tables_dir)
    pages = _pages(spark, tables_dir)
    if board in (schema.WANTED, schema.REMEMBER):
        build = boards.wanted_export if board == schema.WANTED else boards.remember_export
        df = build(pages, book)
    else:
        build = boards.saramin_export if board == schema.SARAMIN else boards.jobkorea_export
        df = build(payloads.parsed_html(pages, board), book)
    return df.select(*EXPORT_COLUMNS[board])


def wanted_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, schema.WANTED)


def remember_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, schema.REMEMBER)


def saramin_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, schema.SARAMIN)


def jobkorea_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, schema.JOBKOREA)


def export_postings(exports: dict[str, DataFrame]) -> DataFrame:
    """Board exports as conformed postings, ordered within a board by search order."""
    frames = []
    for board, label, rank in schema.BOARDS:
        df = exports[board]
        cols = set(df.columns)
        text = {c: (F.coalesce(F.col(c), F.lit("")) if c in cols else F.lit("")) for c in schema.POSTING_COLUMNS if c != "source"}
        for c in ("employment_type", "salary"):
            text[c] = F.when(text[c] == F.lit(""), F.lit(schema.UNDISCLOSED)).otherwise(text[c])
        frames.append(
            df.select(
                "run_date",
                F.lit(rank).alias("source_rank"),
                F.struct(*[F.col(c) for c in boards.SEARCH_ORDER]).alias("line_key"),
                F.lit(label).alias("source"),
                *[text[c].alias(c) for c in schema.POSTING_COLUMNS if c != "source"],
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def curate_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole daily collections from landed payloads, curated per run date."""
    book = RuleBook.load(spark, tables_dir)
    postings = export_postings(board_exports(spark, tables_dir, book))
    kept = dedup.dedup_cascade(postings, order=("source_rank", "line_key"))
    return cur.enrich_postings(kept, book).select(*cur.SNAPSHOT_COLUMNS)


def _collected_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run_date, file_source, url, in_export, in_pages) of every posting URL on the landed pages' run dates."""
    loaded = cur.export_lines(spark, tables_dir).select("run_date", "file_source", "url", F.lit(True).alias("in_export"), F.lit(False).alias("in_pages"))
    both = loaded.join(_pages(spark, tables_dir).select("run_date").distinct(), "run_date", "left_semi")
    for board in schema.BOARD_FILES:
        rebuilt = _export(spark, tables_dir, board).select(
            "run_date", F.lit(board).alias("file_source"), "url", F.lit(False).alias("in_export"), F.lit(True).alias("in_pages")
        )
        both = both.unionByName(rebuilt)
    found = both.where(F.col("url") != "").groupBy("run_date", "file_source", "url")
    return found.agg(F.max("in_export").alias("in_export"), F.max("in_pages").alias("in_pages"))


def reconcile_collected_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting URLs that the boards' exports and the exports rebuilt from pages share or miss, per run and board."""
    exported, rebuilt = F.col("in_export"), F.col("in_pages")
    measures = {
        "exported": exported, "rebuilt": rebuilt, "shared": exported & rebuilt,
        "only_exported": exported & ~rebuilt, "only_rebuilt": rebuilt & ~exported,
    }
    counts = _collected_urls(spark, tables_dir).groupBy("run_date", "file_source").agg(*[F.count_if(c).alias(n) for n, c in measures.items()])
    boards_ = F.explode(F.array(*[F.lit(b) for b in schema.BOARD_FILES])).alias("file_source")
    grid = _pages(spark, tables_dir).select("run_date").distinct().select("run_date", boards_)
    return grid.join(counts, ["run_date", "file_source"], "left").fillna(0, list(measures))


def publish_reconciliation(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> None:
    """Write the URLs found on one side only as the table ``unreconciled_urls``."""
    from ..sources.warehouse import Warehouse

    single = _collected_urls(spark, tables_dir).where(F.col("in_export") != F.col("in_pages"))
    side = F.when(F.col("in_export"), "exported").otherwise("rebuilt").alias("side")
    Warehouse(spark, warehouse_dir).write_table("unreconciled_urls", single.select("run_date", "file_source", "url", side))


def publish_collection(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> None:
    """Write each board's exports and the curated snapshots, per run-date partition."""
    from ..sources.warehouse import Warehouse

    wh = Warehouse(spark, warehouse_dir)
    book = RuleBook.load(spark, tables_dir)
    exports = board_exports(spark, tables_dir, book)
    dates = [r.run_date for r in _pages(spark, tables_dir).select("run_date").distinct().collect()]
    for board, df in exports.items():
        wh.write_runs(f"exports_{board}", df.select(*EXPORT_COLUMNS[board]), keys=dates)
    wh.write_runs("snapshots", curate_from_payloads(spark, tables_dir), keys=dates)


# ------------------------------------------------------------------ paging
def bound_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages a collector would read per search word, and their raw items."""
    book = RuleBook.load(spark, tables_dir)
    pages = _pages(spark, tables_dir).where(F.col("kind") == F.lit("list"))
    # One row per card or link title, so that every page is parsed once for its items and its survivors.
    titles = payloads.parsed_html(pages).select("page_id", "source", _html_items(), F.explode_outer(boards.listed_titles()).alias("title"))
    survives = (F.col("title") != F.lit("")) & ((F.col("source") == F.lit(schema.JOBKOREA)) | boards.saramin_title_kept("title", book))
    parsed = titles.groupBy("page_id").agg(F.first("_html_items").alias("_html_items"), F.max(survives).alias("_survivors"))
    df = _unpacked(pages, parsed)
    src = F.col("source")
    listed = F.when(src.isin(schema.SARAMIN, schema.JOBKOREA), F.coalesce("_survivors", F.lit(False))).otherwise(F.col("items") > 0)
    nonempty = F.col("valid") & listed
    # One search word's pages, in page order. No collector reads more than
    # MAX_PAGES_PER_WORD pages of one word (every read page holds an item,
    # and the largest cap is WANTED_ITEM_CAP items), so later pages are cut
    # by a per-group limit that Spark applies before the shuffle as well,
    # which keeps a word with very many landed pages from filling one task.
    w = Window.partitionBy("run_date", "source", "keyword").orderBy("page", "page_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= MAX_PAGES_PER_WORD)
    df = df.withColumn("_empty_before", F.coalesce(F.max((~nonempty).cast("int")).over(before), F.lit(0)))
    df = df.withColumn("_end_before", F.coalesce(F.max((~F.coalesce("has_next", F.lit(False))).cast("int")).over(before), F.lit(0)))
    df = df.withColumn("_items_before", F.coalesce(F.sum("items").over(before), F.lit(0)))
    cap = F.when(src == F.lit(schema.SARAMIN), PAGE_CAPS[schema.SARAMIN]).when(
        src == F.lit(schema.JOBKOREA), PAGE_CAPS[schema.JOBKOREA]
    ).when(src == F.lit(schema.REMEMBER), PAGE_CAPS[schema.REMEMBER])
    wanted_read = (F.col("_end_before") == 0) & (F.col("_items_before") < WANTED_ITEM_CAP)
    read = nonempty & (F.col("_empty_before") == 0) & F.when(src == F.lit(schema.WANTED), wanted_read).otherwise(F.col("_n") <= cap)
    read_pages = df.groupBy("run_date", "source", "keyword").agg(
        F.count_if(read).cast("int").alias("pages_read"),
        F.coalesce(F.sum(F.when(read, F.col("items"))), F.lit(0)).cast("long").alias("items_read"),
    )
    return read_pages


# ------------------------------------------------------------------ page-level extractions
def extract_iframe_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _parsed(spark, tables_dir, schema.JOBKOREA, "detail")
    rows = parsed.select("page_id", "posting_id", F.posexplode("frames").alias("pos", "src"))
    link = F.when(F.col("src").startswith("/"), F.concat(F.lit(schema.JOBKOREA_HOST), F.col("src"))).otherwise(F.col("src"))
    return rows.select("page_id", "posting_id", (F.col("pos") + 1).cast("int").alias("position"), link.alias("link"))


def card_extraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _parsed(spark, tables_dir, schema.JOBKOREA, "list")
    ids = F.array_distinct(F.filter(F.transform("links", lambda l: l["raw_id"]), lambda i: i.rlike("^[0-9]+$")))
    companies = F.filter(F.transform("company_texts", lambda t: F.trim(t)), lambda t: t != F.lit(""))
    out = parsed.select("page_id", "run_date", "keyword", "page", F.size(ids).alias("linked_ids"), F.size(companies).alias("companies"))
    return out.select(
        "page_id", "run_date", "keyword", F.col("page").cast("int"), F.col("linked_ids").cast("int"), F.col("companies").cast("int"),
        (F.col("linked_ids") - F.col("companies")).cast("int").alias("gap"),
    )


def drop_boilerplate_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-name texts of jobkorea result pages without interface labels, in page order."""
    parsed = _parsed(spark, tables_dir, schema.JOBKOREA, "list")
    rows = parsed.select("page_id", "run_date", "keyword", "page", F.posexplode("company_texts").alias("pos", "text"))
    rows = rows.select("page_id", "run_date", "keyword", "page", (F.col("pos") + 1).cast("int").alias("position"), F.trim("text").alias("company"))
    return rows.where((F.col("company") != F.lit("")) & ~F.col("company").isin(*BOILERPLATE_LABELS))


def route_saramin_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = boards.saramin_card_rows(_parsed(spark, tables_dir, schema.SARAMIN, "list"))
    routed = boards.route_saramin_conditions(F.col("card")["conditions"])
    return cards.select(
        "page_id", F.col("position").alias("card"),
        routed["location"].alias("location"), routed["experience"].alias("experience"), routed["employment_type"].alias("employment_type"),
    )


def route_jobkorea_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = RuleBook.load(spark, tables_dir)
    rows = boards.jobkorea_detail_rows(_parsed(spark, tables_dir, schema.JOBKOREA, "detail"), book)
    s = F.col("slots")
    return rows.select(
        "page_id", "posting_id", s["employment_type"].alias("employment_type"), s["experience"].alias("experience"),
        s["location"].alias("location"), s["salary"].alias("salary"), s["deadline"].alias("deadline"),
    )


# ------------------------------------------------------------------ structured fields
def _remember_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.remember_items(_pages(spark, tables_dir)).dropDuplicates(["page_id", "position"])


def format_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    it = F.col("item")
    return _remember_items(spark, tables_dir).select(
        "page_id", "position", it["id"].cast("string").alias("posting_id"),
        enrich.format_salary(it["min_salary"], it["max_salary"]).alias("salary"),
    )


def experience_from_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    it = F.col("item")
    remember = _remember_items(spark, tables_dir).select(
        "page_id", "position", F.lit("remember").alias("style"),
        enrich.experience_remember_style(it["min_experience"], it["max_experience"]).alias("experience"),
    )
    details = payloads.wanted_details(_pages(spark, tables_dir)).dropDuplicates(["page_id"])
    wanted = details.select(
        "page_id", F.lit(1).alias("position"), F.lit("wanted").alias("style"),
        enrich.experience_wanted_style(F.col("job")["annual_from"]).alias("experience"),
    )
    return wanted.unionByName(remember)


def _wanted_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.wanted_details(_pages(spark, tables_dir)).dropDuplicates(["page_id"])


def wanted_skill_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = RuleBook.load(spark, tables_dir)
    job = F.col("job")
    tags = F.transform(F.coalesce(job["skill_tags"], F.array()), lambda t: t["title"])
    details = _wanted_details(spark, tables_dir).withColumn("_req", F.coalesce(job["detail"]["requirements"], F.lit("")))
    return details.select(
        "page_id", "posting_id", (F.size(tags) > 0).alias("from_tags"), boards.wanted_skills(job, book, "_req").alias("skills")
    )


def map_employment_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = RuleBook.load(spark, tables_dir)
    code = F.col("job")["employment_type"]
    return _wanted_details(spark, tables_dir).select(
        "page_id", "posting_id", code.alias("code"), enrich.map_code(code, book).alias("employment_type")
    )


def canonical_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical posting URL of every posting reference on valid result pages."""
    pages = _pages(spark, tables_dir)
    json_refs = []
    for board, items in ((schema.WANTED, payloads.wanted_items(pages)), (schema.REMEMBER, payloads.remember_items(pages))):
        json_refs.append(
            items.select("page_id", "position", F.lit(board).alias("source"), boards.url_for(board, F.col("item")["id"]).alias("url"))
        )
    parsed = payloads.parsed_html(pages.where(F.col("kind") == F.lit("list")))
    card_value = F.coalesce(F.col("card")["value"], F.lit(""))
    sar = boards.saramin_card_rows(parsed).select(
        "page_id", "position", F.lit(schema.SARAMIN).alias("source"),
        F.when(card_value == F.lit(""), F.lit("")).otherwise(boards.url_for(schema.SARAMIN, card_value)).alias("url"),
    )
    jk = boards.jobkorea_link_rows(parsed).select(
        "page_id", "position", F.lit(schema.JOBKOREA).alias("source"),
        F.when(F.col("posting_id").isNull(), F.lit("")).otherwise(boards.url_for(schema.JOBKOREA, F.col("posting_id"))).alias("url"),
    )
    out = json_refs[0].unionByName(json_refs[1]).dropDuplicates(["page_id", "position"])
    return out.unionByName(sar).unionByName(jk)


CARDS = """
    SELECT DISTINCT p.page_id, c.position, p.source, p.run_date, p.keyword, c.url, c.title, c.company
    FROM (SELECT * FROM {pages} WHERE kind = 'list') p, LATERAL posting_cards(p.source, p.status, p.body) c
"""


def listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting card that landed result pages show, before any filter, by a table function that SQL can call."""
    register_posting_cards(spark)
    return spark.sql(CARDS, pages=_pages(spark, tables_dir))


def attach_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wanted or jobkorea listing with the page id of its detail fetch (null if none)."""
    pages = _pages(spark, tables_dir)
    wanted = payloads.wanted_items(pages).dropDuplicates(["page_id", "position"]).select(
        "run_date", F.lit(schema.WANTED).alias("source"), F.col("page_id").alias("list_page_id"), "position",
        F.col("item")["id"].cast("string").alias("posting_id"),
    )
    parsed = payloads.parsed_html(pages, schema.JOBKOREA, "list")
    jk = boards.jobkorea_cards(parsed).select(
        "run_date", F.lit(schema.JOBKOREA).alias("source"), F.col("page_id").alias("list_page_id"), "position", "posting_id"
    )
    listings = wanted.unionByName(jk)
    details = (
        payloads.good_pages(pages, kind="detail")
        .where(F.col("source").isin(schema.WANTED, schema.JOBKOREA))
        .groupBy("run_date", "source", "posting_id")
        .agg(F.min("page_id").alias("detail_page_id"))
    )
    return listings.join(details, ["run_date", "source", "posting_id"], "left").select(
        "run_date", "source", "list_page_id", "position", "posting_id", "detail_page_id"
    )


