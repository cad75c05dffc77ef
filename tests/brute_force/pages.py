"""Reference parser that extracts tables and trades from a page's DOM tree."""

from functools import cache, cached_property

from tests.brute_force import cells
from tests.brute_force.dom import Document

HEADER_FIELDS = (
    "x=delete_marker,filing date,trade date,ticker,company name,insider name,title,"
    "trade type=trade_type_raw,price,qty=quantity,owned,δown=delta_own,value,"
    "insider cnt=insider_count,trade cnt=trade_count,view=view_link"
)
DICTIONARY = {
    entry.split("=")[0]: entry.split("=")[-1].replace(" ", "_")
    for entry in HEADER_FIELDS.split(",")
}


def is_fetched(snapshot):
    return snapshot["status"] is not None and snapshot["status"] < 400


def is_usable(snapshot):
    return is_fetched(snapshot) and bool(snapshot["html"])


def order(snapshot):
    return snapshot["fetched_at"], snapshot["snapshot_id"]


def extract_cell(cell):
    link = cell.first("a")
    return dict(
        text=cells.clean(" ".join(cell.pieces())),
        anchor_text=link and cells.clean("".join(link.pieces())),
        href=link and link.attributes.get("href"),
    )


class Table:
    def __init__(self, element):
        self.element = element
        self.origin, self.headers = self._headers() if element else (None, [])
        self.matches = [self._match(header) for header in self.headers]
        self.fields = [field for field, _ in self.matches]
        container = element and (element.first("tbody") or element)
        self.rows = container.children("tr") if self.headers else []
        self.verdicts = [self._verdict(row) for row in self.rows]
        self.kept = {
            row_idx: row.children("td")
            for row_idx, row in enumerate(self.rows)
            if self.verdicts[row_idx] == "kept"
        }

    def _headers(self):
        first_body_row = self.element.first("tbody", "tr")
        candidates = {
            "thead": self.element.first("thead", "tr"),
            "tbody": (
                first_body_row
                if first_body_row and first_body_row.first("th")
                else None
            ),
            "first_row": self.element.first("tr"),
        }
        origin, row = next(
            (item for item in candidates.items() if item[1]), (None, None)
        )
        headers = [
            " ".join(filter(None, map(str.strip, cell.pieces())))
            or f"unknown_header_{col_idx}"
            for col_idx, cell in enumerate(row.all("th", "td") if row else [])
        ]
        if headers:
            return origin, headers
        return "generated", [
            f"column_{i}"
            for i in range(len(first_body_row.all("td")) if first_body_row else 0)
        ]

    def _match(self, header):
        cleaned = cells.clean(header.lower())
        key = max((key for key in DICTIONARY if key in cleaned), key=len, default=None)
        if key:
            return DICTIONARY[key], "exact" if key == cleaned else "partial"
        col_idx = max(i for i, other in enumerate(self.headers) if other == header)
        return f"column_{col_idx}_{cleaned.replace(' ', '_')}", "none"

    def _verdict(self, row):
        if row.first("th"):
            return "header"
        if not "".join(row.pieces()).strip():
            return "empty"
        return "kept" if len(row.children("td")) == len(self.headers) else "width"

    def record(self, row_idx):
        raw_trade = {}
        for field, cell in zip(self.fields, self.kept[row_idx]):
            content = extract_cell(cell)
            if field == "ticker":
                raw_trade |= {
                    "ticker": content["anchor_text" if cell.first("a") else "text"],
                    "company_name": None,
                }
                if cells.form_url(content["href"]):
                    raw_trade["ticker_href"] = content["href"]
            elif field == "view_link" and content["href"] is not None:
                raw_trade["detail"] = content["href"]
            elif field != "company_name" or not raw_trade.get(field):
                raw_trade[field] = content["text"]
        trade = cells.parse_trade(raw_trade)
        return trade | dict(
            row_idx=row_idx,
            hash_id=cells.identity(trade),
            insider_count=cells.count(raw_trade.get("insider_count")),
            trade_count=cells.count(raw_trade.get("trade_count")),
            detail_page_url=cells.to_absolute_url(raw_trade.get("detail")),
        )


class Page:
    def __init__(self, html):
        self.document = Document(html)
        self.tables = self.document.root.all("table")
        self.rule, self.table_idx = self._locate()
        self.table = Table(
            None if self.table_idx is None else self.tables[self.table_idx]
        )
        self.records = [self.table.record(row_idx) for row_idx in self.table.kept]
        essential_fields = {"ticker", "filing_date", "trade_date"}
        self.trades = [
            record
            for record in self.records
            if not essential_fields & set(cells.find_missing_fields(record))
        ]
        self.valid = [
            record for record in self.records if not cells.find_missing_fields(record)
        ]
        self.newest_hash = self.trades[0]["hash_id"] if self.trades else None
        self.head_hash = next(
            (trade["hash_id"] for trade in self.trades if trade["row_idx"] < 20), None
        )

    def _locate(self):
        def has_trade_headers(table):
            thead = table.first("thead")
            texts = (
                ["".join(map(str.strip, th.pieces())) for th in thead.all("th")]
                if thead
                else []
            )
            headers = {text.lower().replace("\xa0", " ") for text in texts}
            return (
                len(headers & {"filing date", "ticker", "insider name", "trade type"})
                >= 3
            )

        by_id = [table for table in self.tables if table.has("id", "insidertrades")]
        by_class = [table for table in self.tables if table.has("class", "tinytable")]
        rules = {
            "id_and_class": [table for table in by_id if table in by_class],
            "id": by_id,
            "headers": [table for table in by_class if has_trade_headers(table)],
            "first_class": by_class,
        }
        matches = (
            (rule, self.tables.index(tables[0]))
            for rule, tables in rules.items()
            if tables
        )
        return next(matches, ("none", None))

    def identify(self, attributes):
        for table_idx, table in enumerate(self.tables):
            if all(table.has(name, value) for name, value in attributes.items()):
                return "matched", table_idx
        return ("first_table", 0) if self.tables else ("none", None)

    @cached_property
    def hashes(self):
        return {trade["hash_id"] for trade in self.trades}


@cache
def read(html):
    return Page(html)


def of(snapshot):
    """Return the parsed page for a snapshot, treating a failed fetch as an empty page."""
    return read(snapshot["html"] if is_fetched(snapshot) else None)
