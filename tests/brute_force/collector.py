"""Reference collector that processes pages sequentially and keeps its state in memory."""

from collections import Counter

from ledgerlake.schemas import STATE_COLUMNS, TRADE_FIELDS
from tests.brute_force import cells, pages
from tests.brute_force.extraction import pick
from tests.support import read_rows


class Collector:
    def __init__(self, folder, seeded=True):
        self.registry = {
            row["source_name"]: row for row in read_rows(folder, "source_registry")
        }
        self.active = {
            name
            for name, row in self.registry.items()
            if row["enabled"] is not False and row["url_path"]
        }
        self.usable = sorted(
            filter(pages.is_usable, read_rows(folder, "page_snapshots")),
            key=pages.order,
        )
        self.current = {snapshot["source_name"]: snapshot for snapshot in self.usable}
        self.stored = read_rows(folder, "insider_trades") if seeded else []
        self.known = {row["hash_id"] for row in self.stored}
        self.state = {
            row["source_name"]: row
            for row in read_rows(folder, "source_metadata")
            if seeded
        }
        self.added = []

    def remembered(self, source, column):
        return self.state.get(source, {}).get(column)

    def remember(self, source, **updates):
        self.state[source] = (
            self.state.get(source, dict.fromkeys(STATE_COLUMNS))
            | updates
            | {"source_name": source}
        )

    def store(self, snapshot, now):
        for trade in pages.of(snapshot).valid:
            if trade["hash_id"] not in self.known:
                self.known.add(trade["hash_id"])
                lineage = dict(
                    source=snapshot["source_name"], snapshot_id=snapshot["snapshot_id"]
                )
                self.added.append(
                    trade | lineage | dict(scraped_at=now, updated_at=now)
                )

    def scrape_page(self, snapshot, now):
        source = snapshot["source_name"]
        content_hash = cells.sha256(snapshot["html"])
        self.remember(source, last_checked_at=now)
        if content_hash == self.remembered(source, "last_content_hash"):
            return False
        self.store(snapshot, now)
        self.remember(
            source,
            last_content_hash=content_hash,
            last_scraped_newest_trade_hash=pages.of(snapshot).newest_hash,
            last_successful_scrape_at=now,
        )
        return True

    def scrape(self, sources, now):
        """Scrape each source's latest usable snapshot and return the sources that were parsed."""
        snapshots = sorted(
            (self.current[source] for source in sources if source in self.current),
            key=pages.order,
        )
        return {
            snapshot["source_name"]
            for snapshot in snapshots
            if self.scrape_page(snapshot, now)
        }

    def refusal(self, source, unset_counts=False):
        """Return the rejection reason for a request to run this source, or None if it can run."""
        if source not in self.registry:
            return "unknown"
        enabled = self.registry[source]["enabled"]
        if not (unset_counts if enabled is None else enabled):
            return "disabled"
        return None if self.registry[source]["url_path"] else "no_path"

    def check(self, source, now):
        if source not in self.current:
            return "no_page", None
        head_hash = pages.of(self.current[source]).head_hash
        has_state = source in self.state
        self.remember(source, last_checked_at=now)
        if not head_hash or not has_state:
            return "first_seen" if head_hash else "no_rows", head_hash
        is_unchanged = head_hash == self.remembered(
            source, "last_scraped_newest_trade_hash"
        )
        return "unchanged" if is_unchanged else "changed", head_hash

    def monitor(self):
        seen_periods, log = set(), []
        for snapshot in (
            row for row in self.usable if row["source_name"] in self.active
        ):
            source = snapshot["source_name"]
            now = snapshot["fetched_at"]
            period = source, now.timestamp() // 14_400
            cycle = "check" if period in seen_periods else "full"
            seen_periods.add(period)
            last_trade_hash = self.remembered(source, "last_scraped_newest_trade_hash")
            head_changed = pages.of(snapshot).head_hash not in (None, last_trade_hash)
            needs_refresh = self.registry[source]["enabled"] and head_changed
            self.remember(source, last_checked_at=now)
            n_before = len(self.added)
            parsed = bool(cycle == "full" or needs_refresh) and self.scrape_page(
                snapshot, now
            )
            outcome = dict(
                cycle=cycle, parsed=parsed, n_inserted=len(self.added) - n_before
            )
            log.append(pick(snapshot, "snapshot_id", "source_name") | outcome)
        return log

    def additions(self, *extra_columns):
        return [
            pick(trade, "hash_id", *TRADE_FIELDS, *extra_columns)
            for trade in self.added
        ]

    def n_added(self):
        return Counter(trade["source"] for trade in self.added)

    def n_stored(self):
        return Counter(trade["source"] for trade in self.stored)
