"""Reference extraction steps, each yielding the expected rows for one snapshot."""

from ledgerlake.schemas import TRADE_FIELDS
from tests.brute_force import cells, pages


def pick(row, *names):
    return {name: row[name] for name in names}


def locate_trade_table(snapshot):
    page = pages.read(snapshot["html"])
    yield dict(n_tables=len(page.tables), table_idx=page.table_idx, rule=page.rule)


def locate_generic_table(snapshot):
    identifiers = {
        "by_id": {"id": "insidertrades"},
        "by_attributes": {"class": "tinytable", "cellpadding": "0"},
    }
    for name, attributes in identifiers.items():
        rule, table_idx = pages.read(snapshot["html"]).identify(attributes)
        yield dict(identifier=name, table_idx=table_idx, rule=rule)


def table_headers(snapshot):
    table = pages.of(snapshot).table
    for col_idx, header in enumerate(table.headers):
        yield dict(col_idx=col_idx, header=header, origin=table.origin)


def header_fields(snapshot):
    for col_idx, (field, match_type) in enumerate(pages.of(snapshot).table.matches):
        yield dict(col_idx=col_idx, field=field, matched_by=match_type)


def table_rows(snapshot):
    table = pages.of(snapshot).table
    for row_idx, (row, verdict) in enumerate(zip(table.rows, table.verdicts)):
        yield dict(row_idx=row_idx, n_cells=len(row.children("td")), verdict=verdict)


def table_cells(snapshot):
    for row_idx, row in pages.of(snapshot).table.kept.items():
        for col_idx, cell in enumerate(row):
            yield dict(row_idx=row_idx, col_idx=col_idx, **pages.extract_cell(cell))


def generic_table_records(snapshot):
    page = pages.of(snapshot)
    _, table_idx = page.identify({"id": "insidertrades"})
    table = pages.Table(None if table_idx is None else page.tables[table_idx])
    for row_idx, row in table.kept.items():
        for field, cell in dict(zip(table.fields, row)).items():
            yield dict(
                row_idx=row_idx, field=field, text=pages.extract_cell(cell)["text"]
            )


def parse_trade_pages(snapshot):
    for trade in pages.of(snapshot).trades:
        yield pick(
            trade | {"source": snapshot["source_name"]},
            "row_idx",
            "hash_id",
            *TRADE_FIELDS,
        )


def cluster_page_records(snapshot):
    page = pages.of(snapshot)
    base_fields = (
        "row_idx",
        "ticker",
        "company_name",
        "filing_date",
        "trade_date",
        "value",
    )
    for trade in page.trades if "insider_count" in page.table.fields else []:
        yield pick(
            trade, *base_fields, "insider_count", "trade_count", "detail_page_url"
        )


def rejected_rows(snapshot):
    page = pages.of(snapshot)
    page_errors = {
        "fetch_failed": not pages.is_fetched(snapshot),
        "no_content": not snapshot["html"],
        "no_table": page.table_idx is None,
        "no_headers": not page.table.headers,
    }
    for reason in [reason for reason, applies in page_errors.items() if applies][:1]:
        yield dict(row_idx=-1, stage="page", reason=reason)
    for row_idx, verdict in enumerate(page.table.verdicts):
        if verdict != "kept":
            yield dict(row_idx=row_idx, stage="row", reason=verdict)
    for record in page.records:
        for name in cells.find_missing_fields(record)[:1]:
            stage = "validation" if record in page.trades else "essential"
            yield dict(row_idx=record["row_idx"], stage=stage, reason=f"missing_{name}")


def repair_irregular_tables(snapshot):
    page = pages.of(snapshot)
    tags = page.document.tags
    unbalanced = any(
        tags.count(name) != tags.count(f"/{name}")
        for name in ("table", "tr", "td", "th")
    )
    nested = any(table.first("table") for table in page.tables)
    if unbalanced or nested:
        row_counts = dict(
            n_rows=len(page.table.rows),
            n_kept=len(page.records),
            n_trades=len(page.trades),
        )
        yield dict(unbalanced=unbalanced, nested=nested, **row_counts)
