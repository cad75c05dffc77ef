"""Reference parsers for individual cell values and raw trade rows."""

import hashlib
import math
import re
from datetime import datetime

TIME_FORMATS = ["%H:%M", "%H:%M:%S", "%I:%M %p", "%I:%M:%S %p", "%I:%M%p"]
DATE_FORMATS = ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%b %d, %Y"]
DATE_FORMATS += [
    f"%Y-%m-%d{sep}{time_format}" for sep in " T" for time_format in TIME_FORMATS
]
TRADE_TYPE_CODES = ("P", "S", "S+", "G", "A", "O")


def clean(text):
    return " ".join((text or "").split()) or None


def count(text):
    digits = (clean(text) or "").replace(",", "").partition(".")[0].strip()
    is_int64 = re.fullmatch("[+-]?[0-9]+", digits) and -(2**63) <= int(digits) < 2**63
    return int(digits) if is_int64 else None


def parse_amount(text):
    cleaned = re.sub("[,$£€]", "", clean(text) or "").strip()
    literal = cleaned.removesuffix("%").rstrip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", literal):
        return None
    amount = float(literal) / (100 if cleaned.endswith("%") else 1)
    return amount if math.isfinite(amount) else None


def parse_date(text):
    text = clean(text) or ""
    for date_format in ["%Y%m%d"] if re.fullmatch("[0-9]{8}", text) else DATE_FORMATS:
        if (":" in date_format) == (":" in text):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                continue
    return None


def trade_type(text):
    upper_text = (clean(text) or "").upper()
    prefix = re.match("([A-Z][+-]?) ?-", upper_text)
    candidates = [
        prefix and prefix[1],
        upper_text,
        "P - PURCHASE" in upper_text and "P",
        "S - SALE" in upper_text and "+" not in upper_text and "S",
        ("S + " in upper_text or "SALE + OPTION EXERCISE" in upper_text) and "S+",
        "G - GIFT" in upper_text and "G",
        "A - AWARD" in upper_text and "A",
    ]
    return next(
        (code for code in candidates if code in TRADE_TYPE_CODES),
        "UNK" if upper_text else None,
    )


def split_ticker_and_company(text):
    first_word, _, rest = (clean(text) or "").partition(" ")
    is_ticker = re.fullmatch("[A-Z.]{1,6}", first_word) and first_word.strip(".")
    return (first_word, rest or None) if is_ticker else (None, clean(text))


def form_url(href):
    url = (href or "").rpartition("form4url=")[2]
    return url if "secform4url" in (href or "") and url.startswith("http") else None


def to_absolute_url(href):
    return f"http://screener.example{href}" if (href or "").startswith("/") else href


def parse_trade(raw_trade):
    ticker, company = split_ticker_and_company(raw_trade.get("ticker"))
    trade = {
        name: parse_date(raw_trade.get(name)) for name in ("filing_date", "trade_date")
    }
    trade |= {name: clean(raw_trade.get(name)) for name in ("insider_name", "title")}
    trade |= {name: count(raw_trade.get(name)) for name in ("quantity", "owned")}
    trade |= {
        name: parse_amount(raw_trade.get(name))
        for name in ("price", "delta_own", "value")
    }
    if trade["value"] is None and None not in (trade["price"], trade["quantity"]):
        trade["value"] = trade["price"] * trade["quantity"]
    return trade | dict(
        ticker=ticker,
        company_name=company or clean(raw_trade.get("company_name")),
        trade_type=trade_type(raw_trade.get("trade_type_raw")),
        form_url=form_url(raw_trade.get("ticker_href")),
    )


def find_missing_fields(trade):
    required = (
        "ticker",
        "filing_date",
        "trade_date",
        "company_name",
        "insider_name",
        "trade_type",
    )
    return [name for name in required if trade[name] is None]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def identity(trade):
    key_fields = "filing_date insider_name price quantity ticker title trade_date trade_type value"
    return sha256(
        "|".join(str(trade[name]).strip().lower() for name in key_fields.split())
    )
