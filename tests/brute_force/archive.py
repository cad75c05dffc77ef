"""Reference queries over the page archive, using Python lists and sets."""

from collections import defaultdict
from itertools import pairwise

from tests.brute_force import pages
from tests.brute_force.collector import Collector


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def neighbours(folder):
    by_source = group_by(
        Collector(folder).usable, lambda snapshot: snapshot["source_name"]
    )
    return [pair for snapshots in by_source.values() for pair in pairwise(snapshots)]


def get_trade_occurrences(folder):
    return [
        snapshot | trade
        for snapshot in Collector(folder).usable
        for trade in pages.of(snapshot).valid
    ]


def trades_by_source(folder):
    by_source = group_by(get_trade_occurrences(folder), lambda row: row["source_name"])
    return {name: {row["hash_id"] for row in rows} for name, rows in by_source.items()}
