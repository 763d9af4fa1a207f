"""Card features and message routes by their definitions, row by row, for comparison with the distributed versions."""

import json
import math
import re
import sys
from datetime import datetime
from fractions import Fraction
from importlib import resources


def distance_km(first, second):
    """From the straight line between two points on the sphere, so not by the formula under test."""

    def point(row):
        lat = math.radians(row["location_latitude"])
        lon = math.radians(row["location_longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(min(1, math.dist(point(first), point(second)) / 2))


def retained_history(history):
    """The rows of a card's history that no later row outdates by more than ten minutes."""
    newest = history[-1]["event_ts"]
    for row in reversed(history):
        newest = max(newest, row["event_ts"])
        if (newest - row["event_ts"]).total_seconds() <= 600:
            yield row


def features_as_listed(rows):
    """``(seq, count, spend, travel)`` for rows that arrive in the order given."""
    results, histories = [], {}
    for row in rows:
        history = histories.setdefault(row["card_id"], [])
        history.append(row)
        amounts = [
            Fraction(str(known["amount"])) for known in retained_history(history)
        ]
        before = history[-2:][0]
        seconds = abs((row["event_ts"] - before["event_ts"]).total_seconds())
        reach_km = 0.5 if seconds < 1 else 800 * seconds / 3600
        spend = math.floor(sum(amounts) * 100 + Fraction(1, 2)) / 100
        results.append(
            (row["seq"], len(amounts), spend, int(distance_km(before, row) > reach_km))
        )
    return results


def features_in_event_order(rows):
    return features_as_listed(
        sorted(rows, key=lambda row: (row["event_ts"], row["seq"]))
    )


def reference_route(payload):
    """A message's route under the bundled contract, with Python's own parsers."""

    def refuse(constant):
        raise ValueError(constant)

    try:
        event = json.loads(payload.decode(), parse_constant=refuse, parse_int=float)
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json"
    if not conforms(
        event,
        json.loads(
            (resources.files("txrisk") / "event_schemas/transaction.json").read_text()
        ),
    ):
        return "schema"
    shape = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    try:
        datetime.fromisoformat(event["timestamp"])
    except ValueError:
        return "bad_timestamp"
    return (
        "valid"
        if re.fullmatch(shape, event["timestamp"], re.ASCII)
        else "bad_timestamp"
    )


def conforms(value, rules):
    if not isinstance(
        value, {"object": dict, "number": float, "string": str}[rules["type"]]
    ):
        return False
    if isinstance(value, dict):
        known = set(rules["required"]) <= value.keys() <= rules["properties"].keys()
        return known and all(
            conforms(inner, rules["properties"][key]) for key, inner in value.items()
        )
    if isinstance(value, float):
        return rules["minimum"] <= value <= rules.get("maximum", sys.float_info.max)
    return value in rules.get("enum", [value]) and bool(
        re.fullmatch(rules.get("pattern", "(?s).*"), value)
    )
