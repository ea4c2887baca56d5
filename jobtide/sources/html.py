"""Element extraction from landed HTML, run inside Spark tasks.

Spark has no HTML parser, so pages are parsed by the standard library's
``html.parser`` inside ``mapInPandas`` (Arrow batches, one Python worker per
partition). The parser only pulls out the few elements each board needs, as
plain arrays of structs; filtering, joining, deduplication and routing then
happen in Spark expressions. Entities are decoded by the parser.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Classes marking the elements the board extractors read.
SARAMIN_CARD = "item_recruit"
JOBKOREA_LINK_MARK = "/Recruit/GI_Read/"
JOBKOREA_TITLE_CLASSES = ("text-typo-b1-18",)
JOBKOREA_COMPANY_CLASSES = ("text-gray700", "text-typo-b2-16")
JOBKOREA_VALUE_CLASSES = ("whitespace-pre-wrap",)


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def has_classes(self, wanted) -> bool:
        return set(wanted) <= self.classes()

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                parts.append(n)
            else:
                stack.extend(reversed(n.children))
        return "".join(parts)

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def find_all(self, tag: str | None = None, classes=()):
        return [n for n in self.iter() if (tag is None or n.tag == tag) and n.has_classes(classes)]

    def find(self, tag: str | None = None, classes=()):
        for n in self.iter():
            if (tag is None or n.tag == tag) and n.has_classes(classes):
                return n
        return None

    def ancestor(self, tag: str) -> Node | None:
        p = self.parent
        while p is not None and p.tag != tag:
            p = p.parent
        return p


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


# ------------------------------------------------------------------ board extractors
def saramin_cards(html: str) -> list[dict]:
    cards = []
    for card in parse(html).find_all(None, (SARAMIN_CARD,)):
        head = card.find("h2", ("job_tit",))
        link = head.find("a") if head is not None else None
        corp = card.find("strong", ("corp_name",))
        cond = card.find("div", ("job_condition",))
        date = card.find("span", ("date",))
        spans = []
        if cond is not None:
            for child in cond.children:
                if isinstance(child, Node) and child.tag == "span":
                    links = child.find_all("a")
                    spans.append(
                        {
                            "has_link": bool(links),
                            "link_text": " ".join(a.text().strip() for a in links),
                            "text": child.text().strip(),
                        }
                    )
        cards.append(
            {
                "value": card.attrs.get("value", ""),
                "has_link": link is not None,
                "title_attr": (link.attrs.get("title", "") if link is not None else "").strip(),
                "link_text": link.text().strip() if link is not None else "",
                "company": corp.text().strip() if corp is not None else "",
                "conditions": spans,
                "date": date.text().strip() if date is not None else None,
            }
        )
    return cards


def _first_class_text(scope: Node | None, classes) -> str:
    if scope is None:
        return ""
    hit = scope.find("span", classes)
    return hit.text().strip() if hit is not None else ""


def jobkorea_links(html: str) -> list[dict]:
    out = []
    for a in parse(html).find_all("a"):
        href = a.attrs.get("href", "")
        if JOBKOREA_LINK_MARK not in href:
            continue
        raw_id = href.split(JOBKOREA_LINK_MARK, 1)[1].split("?", 1)[0]
        scope = a.ancestor("div")
        out.append(
            {
                "href": href,
                "raw_id": raw_id,
                "title": _first_class_text(scope, JOBKOREA_TITLE_CLASSES),
                "company": _first_class_text(scope, JOBKOREA_COMPANY_CLASSES),
            }
        )
    return out


def jobkorea_company_texts(html: str) -> list[str]:
    return [s.text().strip() for s in parse(html).find_all("span", JOBKOREA_COMPANY_CLASSES)]


def jobkorea_detail(html: str) -> tuple[list[str], list[str]]:
    root = parse(html)
    values = [t for t in (s.text().strip() for s in root.find_all("span", JOBKOREA_VALUE_CLASSES)) if t]
    frames = [f.attrs.get("src", "") for f in root.find_all("iframe") if "src" in f.attrs]
    return values, frames


def page_text(html: str) -> str:
    """Text content with tags removed (script and style bodies dropped)."""
    root = parse(html)
    for n in root.iter():
        if n.tag in ("script", "style"):
            n.children = []
    return root.text()


# ------------------------------------------------------------------ Spark glue
# Page columns carried through the parse unchanged.
PAGE_COLUMNS = ("page_id", "run_date", "source", "kind", "keyword", "keyword_rank", "page", "posting_id", "fetched_at")
PARSED_SCHEMA = (
    "page_id long, run_date date, source string, kind string, keyword string, keyword_rank int, page int, "
    "posting_id string, fetched_at timestamp_ntz, "
    "cards array<struct<value:string, has_link:boolean, title_attr:string, link_text:string, company:string, "
    "conditions:array<struct<has_link:boolean, link_text:string, text:string>>, date:string>>, "
    "links array<struct<href:string, raw_id:string, title:string, company:string>>, "
    "company_texts array<string>, values array<string>, frames array<string>, text string"
)


def _parse_row(source: str, kind: str, html: str) -> dict:
    row = {"cards": None, "links": None, "company_texts": None, "values": None, "frames": None, "text": None}
    if source == "saramin":
        row["cards"] = saramin_cards(html)
    elif source == "jobkorea" and kind == "list":
        row["links"] = jobkorea_links(html)
        row["company_texts"] = jobkorea_company_texts(html)
    elif source == "jobkorea" and kind == "detail":
        row["values"], row["frames"] = jobkorea_detail(html)
    elif source == "jobkorea" and kind == "iframe":
        row["text"] = page_text(html)
    return row


PARSED_FIELDS = ("cards", "links", "company_texts", "values", "frames", "text")


def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: page columns + html -> page columns + extracted elements."""
    for pdf in batches:
        parsed = [_parse_row(s, k, h or "") for s, k, h in zip(pdf["source"], pdf["kind"], pdf["html"])]
        out = pdf[list(PAGE_COLUMNS)].reset_index(drop=True)
        for f in PARSED_FIELDS:
            out[f] = [r[f] for r in parsed]
        yield out
