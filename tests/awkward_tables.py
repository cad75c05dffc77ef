"""A small edge-case dataset: malformed HTML, ties, duplicates, nulls and non-finite numbers.

All names, trades and pages are synthetic and deliberately corrupted.
"""

import math
import random
from datetime import date, timedelta

from ledgerlake.schemas import INPUT_SCHEMAS, RAW_CELLS, TRADE_FIELDS
from tests.brute_force import cells, pages
from tests.support import timestamp_at, write_input_folder

SOURCES = [
    "hot",
    "Hot",
    " hot",
    "quiet",
    "unset",
    "off",
    "pathless",
    "retired",
    "twin",
    "é",
]
REGISTRY = [
    ("hot", "/hot", True),
    ("Hot", " /hot ", True),
    ("quiet", "/quiet?x=1", True),
    ("unset", "/unset", None),
    ("off", "/off", False),
    ("pathless", "", True),
    ("nowhere", None, None),
    ("twin", " ", True),
    ("é", "/é", True),
    ("silent", "/silent", True),
]

VALID_CELLS = {
    "filing_date": [
        "2024-06-03 17:05:59",
        "2024-6-4T07:05",
        "2024-06-05 5:05 pm",
        "20240606",
    ],
    "trade_date": [
        "2024-05-27",
        "5/28/2024",
        "29/05/2024",
        "MAY 30, 2024",
        " Jun\x1f2, 2024 ",
    ],
    "ticker": ["ABC", "ABC", "BCD.B", "XY Xy & Sons", " Q\xa0"],
    "company_name": ["Abc Inc", "Abc  Inc.", "Ørn <Holdings>"],
    "insider_name": [
        "Doe Jo",
        "DOE JO",
        "Roe\tSam",
        "İpek ΟΔΟΣ",
        "O'Neil Pat",
        "Poe Alex",
    ],
    "title": ["CEO", "Dir, 10%", "", "VP ServiceOps", "chief financial officer"],
    "trade_type_raw": [
        "P - Purchase",
        "p-purchase",
        "P",
        "S - Sale+OE",
        "S + Sale",
        "M - OptEx",
        "o",
    ],
    "price": ["$12.50", "$0.00", "€ 3.3", "$0.00005", "1.5e4", "-"],
    "quantity": ["+5,000", "-1.9", "007", "9,000,000,000,000,001", "-300"],
    "owned": ["13,757", "0", "", "9223372036854775808"],
    "delta_own": ["+10%", "-3 %", "New", "0%", "-0%"],
    "value": ["-$62,500", "", "", "$12,345,678", "1e400"],
    "ticker_href": [
        "/company/A",
        "/go?a=1&secform4url=http://forms.example/1",
        "/secform4url",
        None,
    ],
}
INVALID_CELLS = [
    None,
    "",
    " \xa0",
    "n/a",
    "2023-02-29",
    "0000-01-01",
    "10:30",
    "bcd",
    "...",
    "($1)",
    "S--x",
]
LINKS = [
    None,
    "<a href=/f/1>form</a>",
    "<A title='>' HREF='//f?a=1&amp;b'>",
    "<a></a><a href=x>",
    "<abbr>",
]
COLUMNS = {
    "X": None,
    "Filing&nbsp;Date": "filing_date",
    "Trade<br>Date": "trade_date",
    "Ticker": "ticker",
    "Company Name": "company_name",
    "Insider Name": "insider_name",
    "Title": "title",
    "Trade Type": "trade_type_raw",
    "Last price": "price",
    "Qty": "quantity",
    "Qty Owned": "owned",
    "&Delta;Own": "delta_own",
    "Value": "value",
}
EXTRA_COLUMNS = {
    "Tax": None,
    "Industry": "title",
    "": "title",
    "Insider Cnt": "owned",
    "Trade Cnt": "quantity",
    "View": "ticker",
    "TICKER": "ticker",
    "company  name": "title",
}
NUMBERS = [
    None,
    0.0,
    -0.0,
    7.5,
    7.5,
    8.25,
    9.0,
    750.0,
    0.1,
    30_000.5,
    math.nan,
    math.inf,
    -math.inf,
]


def write(path, seed=7):
    rng = random.Random(seed)
    trade_pool = [_random_raw_trade(rng) for _ in range(70)]
    snapshots = _random_snapshots(rng, trade_pool)
    ledger = _random_ledger(rng, trade_pool)
    return write_input_folder(
        path,
        source_registry=[
            dict(zip(INPUT_SCHEMAS["source_registry"].names, row)) for row in REGISTRY
        ],
        run_requests=_with_duplicates(rng, [_random_request(rng) for _ in range(40)]),
        page_snapshots=snapshots,
        fetch_log=_with_duplicates(rng, [_random_attempt(rng, i) for i in range(400)]),
        raw_trade_rows=_with_duplicates(
            rng, [_random_raw_row(rng, i, trade_pool) for i in range(400)]
        ),
        insider_trades=ledger,
        trade_updates=_with_duplicates(
            rng, [_random_update(rng, i, ledger) for i in range(150)]
        ),
        source_metadata=[
            _random_state(rng, name, snapshots) for name in [*SOURCES[:-1], "silent"]
        ],
        source_metadata_updates=_with_duplicates(
            rng,
            [
                _random_state(rng, rng.choice([*SOURCES[3:], None, "new"]), snapshots)
                | {"update_id": i}
                for i in range(20)
            ],
        ),
    )


def random_pages(n_pages, seed):
    rng = random.Random(seed)
    return [
        _random_page(rng, [_random_raw_trade(rng) for _ in range(rng.randrange(5))])
        for _ in range(n_pages)
    ]


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 10
    return rng.sample(rows, len(rows))


def _random_source(rng):
    return "hot" if rng.random() < 0.35 else rng.choice(SOURCES)


def _random_timestamp(rng):
    day = rng.choice([0, 0, 0, 20])
    return timestamp_at(
        days=day, minutes=30 * rng.randrange(30), microseconds=rng.choice([0, 0, 1, -1])
    )


def _random_raw_trade(rng):
    return {
        name: rng.choice(INVALID_CELLS if rng.random() < 0.04 else VALID_CELLS[name])
        for name in RAW_CELLS
    }


def _random_raw_row(rng, record_id, trade_pool):
    raw_trade = rng.choice(trade_pool) if rng.random() < 0.6 else _random_raw_trade(rng)
    source = _random_source(rng) if rng.random() < 0.95 else None
    return raw_trade | dict(
        record_id=record_id,
        source=source,
        scraped_at=_random_timestamp(rng),
        link_html=rng.choice(LINKS),
    )


def _random_request(rng):
    return dict(
        run_id=rng.randrange(6),
        command=rng.choice(["full", "check"]),
        source_name=rng.choice([*SOURCES, "nowhere", "silent", "typo"]),
        force_refresh=rng.choice([True, False, None]),
        requested_at=_random_timestamp(rng),
    )


def _random_attempt(rng, attempt_id):
    source = _random_source(rng)
    return dict(
        attempt_id=attempt_id,
        request_id=rng.randrange(250),
        attempt_no=rng.choice([1, 1, 2, 3]),
        source_name=source,
        url=f"http://screener.example/{source}",
        started_at=_random_timestamp(rng),
        elapsed_ms=rng.choice([None, 30, rng.randrange(30_000)]),
        status=rng.choice([200, 200, 304, 399, 400, 404, 429, 500, 501, 503, None]),
    )


def _random_trade(rng):
    trade_date = date(2024, 2, 20) + timedelta(
        days=rng.choice([rng.randrange(14), 97, -60])
    )
    insider_names = [
        "Doe Jo",
        "DOE JO",
        "Roe Sam",
        "Longname, A.",
        "Longname B",
        "Longnam B",
        " ",
        "Loner Kim",
    ]
    return dict(
        filing_date=trade_date + timedelta(days=rng.choice([0, 1, 2, 2, -1, 90])),
        trade_date=trade_date,
        ticker=rng.choice(["ABC", "ABC", "abc", "BCD.B", "Q"]),
        company_name=rng.choice(["Abc Inc", 'The "Old"\nAbc\\', "", None]),
        insider_name=rng.choice(insider_names),
        title=rng.choice(
            [None, "CEO", "co-ceo", "VP ServiceOps", " Chief Financial Officer", "CFOs"]
        ),
        trade_type=rng.choice(["P", "P", "P", "S", "S+", "A", "UNK", "p"]),
        price=rng.choice(NUMBERS),
        quantity=rng.choice([None, 0, 100, 100, -100, 2**40]),
        owned=rng.choice([None, 0, 100, 200, 2**63 - 1]),
        delta_own=rng.choice(NUMBERS),
        value=rng.choice([*NUMBERS, 1e16, -30_000.5, 0.1 + 0.2]),
        form_url=rng.choice([None, "http://forms.example/é"]),
        source=_random_source(rng),
    )


def _random_ledger(rng, trade_pool):
    parsed_trades = [
        cells.parse_trade(raw_trade) | {"source": "hot"}
        for raw_trade in trade_pool[::3]
    ]
    trades = [
        trade for trade in parsed_trades if not cells.find_missing_fields(trade)
    ] + [_random_trade(rng) for _ in range(400)]
    by_hash = {cells.identity(trade): trade for trade in trades}
    ledger = []
    for i, (hash_id, trade) in enumerate(by_hash.items()):
        scraped_at = _random_timestamp(rng)
        values = rng.choice(trades) if rng.random() < 0.03 else trade
        timestamps = dict(
            scraped_at=scraped_at,
            updated_at=rng.choice([scraped_at, _random_timestamp(rng)]),
        )
        overrides = {"price": 1.25} if rng.random() < 0.03 else {}
        ledger.append(
            values | overrides | timestamps | dict(id=i * 3 + 1, hash_id=hash_id)
        )
    return rng.sample(ledger, len(ledger))


def _random_update(rng, update_id, ledger):
    existing = ledger[0] if rng.random() < 0.3 else rng.choice(ledger[:25])
    update = dict(
        existing,
        hash_id=rng.choice(
            [existing["hash_id"]] * 5 + ["new", f"new-{update_id % 9}", "", None]
        ),
    )
    for field in rng.sample(TRADE_FIELDS, rng.choice([0, 0, 1, 3])):
        update[field] = rng.choice([_random_trade(rng)[field]] * 3 + [None])
    return update | dict(update_id=update_id, issued_at=_random_timestamp(rng))


def _random_state(rng, source_name, snapshots):
    source_pages = sorted(
        (
            page
            for page in snapshots
            if page["source_name"] == source_name and pages.is_usable(page)
        ),
        key=pages.order,
    )
    html_choices = (
        [source_pages[0]["html"], source_pages[-1]["html"], source_pages[-1]["html"]]
        if source_pages
        else []
    )
    content_html, newest_trade_html = (
        rng.choice([*html_choices, None]) for _ in range(2)
    )
    return dict(
        source_name=source_name,
        last_content_hash=content_html and cells.sha256(content_html),
        last_scraped_newest_trade_hash=pages.read(newest_trade_html).newest_hash,
        last_successful_scrape_at=rng.choice(
            [
                None,
                timestamp_at(hours=-4),
                timestamp_at(hours=-4, microseconds=1),
                timestamp_at(),
            ]
        ),
        last_checked_at=rng.choice(
            [
                None,
                timestamp_at(minutes=-10),
                timestamp_at(microseconds=1),
                _random_timestamp(rng),
            ]
        ),
    )


def _random_snapshots(rng, trade_pool):
    trade_batches = [
        trade_pool[start : start + size] for start in range(0, 66, 3) for size in (2, 5)
    ]
    snapshots, pages_by_source = [], {}
    for snapshot_id in rng.sample(range(200), 200):
        source = _random_source(rng)
        previous_pages = pages_by_source.setdefault(source, [])
        if previous_pages and rng.random() < 0.55:
            html = rng.choice(previous_pages[:3]) + rng.choice(
                ["", "", "\r\n<p>Made at 10:30</p>"]
            )
        else:
            html = _random_page(rng, rng.choice(trade_batches))
            previous_pages.append(html)
        snapshots.append(
            dict(
                snapshot_id=snapshot_id,
                source_name=source,
                url=f"http://screener.example/{source}",
                fetched_at=_random_timestamp(rng),
                status=rng.choice([200] * 12 + [304, 400, 503, None]),
                html=rng.choice([html] * 25 + [None, "", "<p>Back soon</p>"]),
            )
        )
    return snapshots


def _random_page(rng, trades):
    columns = list(COLUMNS.items())
    if rng.random() < 0.4:
        columns += rng.choices(list(EXTRA_COLUMNS.items()), k=4)
    if rng.random() < 0.2:
        rng.shuffle(columns)
    close_tags = rng.random() < 0.8
    uppercase_tags = rng.random() < 0.15

    def render_tag(name, content):
        name = name.upper() if uppercase_tags else name
        attributes = rng.choice(
            ["", "", "", " align=right", "\ntitle='a > <td>'", ' class="x"']
        )
        return f"<{name}{attributes}>{content}" + (f"</{name}>" if close_tags else "")

    def render_row(trade):
        contents = [_random_cell(rng, trade, field) for _, field in columns]
        malformed_rows = [
            contents[1:],
            [*contents, "x"],
            ["&nbsp;<!-- x -->"] * len(contents),
            [],
            ["ad"],
        ]
        return render_tag(
            "tr",
            "".join(
                render_tag("td", cell)
                for cell in rng.choice([contents] * 30 + malformed_rows)
            ),
        )

    header_tag = rng.choice(["th"] * 6 + ["td"])
    header = render_tag(
        "tr", "".join(render_tag(header_tag, text) for text, _ in columns)
    )
    filler = render_tag("tr", render_tag("td", "ad")) * rng.choice([0] * 12 + [19, 20])
    body = filler + "\n".join(
        rng.choice([""] * 12 + [header]) + render_row(trade) for trade in trades
    )
    inner_html = rng.choice(
        [f"<thead>{header}</thead>\n<tbody>{body}</tbody>"] * 10
        + [
            f"<thead>{header}<tbody>{body}",
            f"<tbody>{header}{body}</tbody>",
            f"{header}{body}",
            f"<thead>{header}</thead>{body}<tfoot>{header}</tfoot>",
            f"{header}<tbody>{body}</tbody><tbody>{body}</tbody>",
            f"<thead><tr></tr></thead><tbody>{body}</tbody>",
            f"<thead></thead><tbody>{header}{body}<form><tr><td>x</td></tr></form></tbody>",
            f"<tr><td><table><thead>{header}</thead><tbody>{body}</tbody></table></td></tr>",
            f"<tr><td>a</td><td><table>{header}{body}</table></td></tr>",
            "",
        ]
    )
    attribute_choices = [
        'class="tinytable" id="insidertrades"',
        "ID=insidertrades CLASS='wide tinytable'",
        "title='id=\"x\"' id = 'insidertrades'",
        "cellpadding=0 class=tinytable",
    ]
    table_attributes = rng.choice(
        attribute_choices * 4 + ['data-id="insidertrades" class="tinytable-2"']
    )
    preamble = rng.choice(
        [
            "<!DOCTYPE html><style>td>b{}</style>",
            "table 1 < 2",
            "</table>",
            "<table class=tinytable><tr><th>Key<tr><td>P</table>",
            "<!-- <table id=insidertrades> --><script>'<table id=insidertrades>'</SCRIPT >",
            "<table class=frame><tr><td>",
        ]
    )
    html = f"{preamble}<table {table_attributes}>{inner_html}</table><p>&copy; Screener</p>"
    return html[: rng.randrange(len(html))] if rng.random() < 0.08 else html


def _random_cell(rng, trade, field):
    text = (trade.get(field) or "").replace("&", "&amp;").replace("<", "&lt;")
    if rng.random() < 0.1:
        text = text.replace("'", "&#x27;").replace("Ø", "&#216;").replace("€", "&euro;")
    if field == "ticker" and trade["ticker_href"]:
        href = trade["ticker_href"].replace("&", rng.choice(["&amp;", "&"]))
        link_attributes = rng.choice(
            [
                f'href="{href}"',
                f"title='1y > 5y' HREF='{href}'",
                f"href={href}",
                "name=x",
            ]
        )
        text = f"<b><a {link_attributes}><i>{text[:1]}</i>{text[1:]}</a></b> <a href=/chart>chart</a>"
    wrappers = [
        "<div>{}</div>",
        "{}<!-- <td>old</td> -->",
        "<script>tip('</td>')</script>{}",
        "<table><tr><td>{}</td></tr></table>",
        "<table><tr><td><table><tr><td>{}</table></table>",
    ]
    return rng.choice(["{}"] * 60 + wrappers).format(text)
