"""Naive pure-Python reference implementations for jobs that have no SQL reference query."""

import csv
import re
from collections import Counter
from dataclasses import astuple
from fractions import Fraction
from itertools import count, groupby

from tests.builders import HEADER


def reference_prune(facts, limits):
    """Map each pruned fact to the rule and iteration that removed it, applying rules in order with exact fractions."""
    (
        carrier_floor,
        market_floor,
        metro_floor,
        min_market_share,
        min_metro_share,
        exempt_above,
    ) = (Fraction(str(limit)) for limit in astuple(limits))
    pax_day_by_fact = {
        fact: Fraction(str(fact.passengers)) * 10 / fact.days for fact in facts
    }
    removed = {}

    def sum_by(*keys):
        sums = Counter()
        for fact, pax_day in pax_day_by_fact.items():
            sums[tuple(fact[key] for key in keys)] += pax_day
        return lambda fact: sums[tuple(fact[key] for key in keys)]

    def remove(outcome, iteration, predicate):
        for fact in list(filter(predicate, pax_day_by_fact)):
            removed[fact] = (outcome, iteration)
            del pax_day_by_fact[fact]

    def share_below(numerator, denominator, min_share):
        return lambda fact: pax_day_by_fact[fact] <= exempt_above and (
            denominator(fact) == 0 or numerator(fact) / denominator(fact) < min_share
        )

    def total_below(get_total, floor):
        return lambda fact: get_total(fact) < floor

    remove("carrier_floor", 0, total_below(pax_day_by_fact.get, carrier_floor))
    for iteration in count(1):
        previous_count = len(pax_day_by_fact)
        remove(
            "market_floor",
            iteration,
            total_below(sum_by("origin", "dest"), market_floor),
        )
        remove(
            "metro_floor",
            iteration,
            total_below(sum_by("origin_metro", "dest_metro"), metro_floor),
        )
        has_low_metro_share = share_below(
            sum_by("origin_metro", "dest_metro", "carrier"),
            sum_by("origin_metro", "dest_metro"),
            min_metro_share,
        )
        remove(
            "market_share",
            iteration,
            share_below(
                pax_day_by_fact.get, sum_by("origin", "dest"), min_market_share
            ),
        )
        remove("metro_share", iteration, has_low_metro_share)
        if len(pax_day_by_fact) == previous_count:
            return removed


def reference_parse_csv(lines):
    """Parse ``(file_id, line_no, line_text)`` tuples with the csv module into records and malformed line keys."""
    records, bad_lines = [], []
    for file_id, file_lines in groupby(sorted(lines), key=lambda line: line[0]):
        cleaned_lines = (
            (line_no, text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}").rstrip("\r"))
            for _, line_no, text in file_lines
        )
        rows = [
            (line_no, text, next(csv.reader([text])))
            for line_no, text in cleaned_lines
            if text
        ]
        if not rows or not set(HEADER.split(",")) <= set(rows[0][2]):
            continue
        header_names = rows[0][2]
        for line_no, text, fields in rows[1:]:
            cells = [
                (fields + [""] * len(header_names))[header_names.index(name)]
                for name in HEADER.split(",")
            ]
            try:
                if text.count('"') % 2 or len(fields) > len(header_names):
                    raise ValueError(text)
                records.append(
                    (
                        file_id,
                        line_no,
                        *map(typed, cells, [int] * 2 + [str] * 3 + [float] * 3),
                    )
                )
            except ValueError:
                bad_lines.append((file_id, line_no))
    return records, bad_lines


def typed(cell, kind):
    if cell == "" or (kind is not str and cell in ("NA", "N/A", "NULL", "NaN")):
        return None
    if kind is not str and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell):
        raise ValueError(cell)
    if kind is int and not -(2**31) <= int(cell) < 2**31:
        raise ValueError(cell)
    return kind(cell)
