"""Brute-force reference implementations of operators that SQL can't express, for small inputs."""

import csv
import io
import re
from datetime import datetime
from itertools import combinations

from tests.samples import BYTE_ORDER_MARK

_REQUIRED_COLUMNS = ("Date", "Vendor", "Customer", "Item", "Price")
_LABEL_COLUMNS = ("Profession", "Category")


def read_sheets(files):
    """Parse ``(file_path, content)`` pairs of CSV files into sales and rejected records."""
    sales, rejects = [], []
    for path, content in files:
        text = io.StringIO(content.removeprefix(BYTE_ORDER_MARK), newline="")
        records = [record for record in csv.reader(text) if record]
        for record in records[1:]:
            cells = dict(zip(records[0], record + [None] * len(records[0])))
            day, vendor, customer, item, price = raw = [
                cells.get(name) for name in _REQUIRED_COLUMNS
            ]
            labels = [cells.get(name, "") for name in _LABEL_COLUMNS]
            violations = {
                "bad_date": day is not None and _parse_date(day) is None,
                "bad_price": price is not None and _parse_credits(price) is None,
                "missing_field": None in raw + labels,
                "negative_amount": (_parse_credits(price or "") or 0) < 0,
            }
            if reasons := [reason for reason, applies in violations.items() if applies]:
                rejects.append((path, reasons[0], *raw))
            else:
                names = [name.strip() for name in (vendor, item, customer)]
                labels = [label.strip() or None for label in labels]
                sales.append(
                    (path, _parse_date(day), *names, _parse_credits(price), *labels)
                )
    return sales, rejects


def _parse_date(text):
    try:
        month, day, year = map(
            int, re.fullmatch(r"(?a)(\d\d?)/(\d\d?)/(\d\d)", text).groups()
        )
        return datetime(1969 + (year - 69) % 100, month, day)
    except (AttributeError, ValueError):
        return None


def _parse_credits(text):
    digits = re.sub('[,"]', "", text).strip()
    try:
        value = float(digits)
    except ValueError:
        return None
    is_decimal = set(digits) <= set("0123456789+-.eE")
    return int(value) if is_decimal and -(2**63) <= value < 2**63 else None


def groups(nodes, edges):
    """Return the connected components of the graph as sets of nodes."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def similar_names(names, threshold):
    """Return ``(item_a, item_b, similarity)`` where trigram Jaccard similarity >= ``threshold``."""
    lowercased = {name: name.lower() for name in names}
    trigrams = {
        name: {text[n : n + 3] for n in range(len(text) - 2)}
        for name, text in lowercased.items()
    }
    pairs = combinations(sorted(name for name in trigrams if trigrams[name]), 2)
    scored = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    )
    return {pair for pair in scored if pair[2] >= threshold}
