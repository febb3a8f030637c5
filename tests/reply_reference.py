"""Reference reading of the financial reply rules with Python's json module (test use only)."""

from __future__ import annotations

import json


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _str(v):
    return v if isinstance(v, str) else None


def parse_reply(reply):
    """(parse_ok, total_expenditures, total_profits, table_summary as list of tuples or None)."""
    if reply is None:
        return False, None, None, None
    try:
        obj = json.loads(reply)
    except ValueError:
        return False, None, None, None
    if not isinstance(obj, dict):
        return False, None, None, None
    if list(obj.keys()) == ["result"] and isinstance(obj["result"], dict):
        obj = obj["result"]
    ts = obj.get("table_summary")
    summary = None
    if isinstance(ts, list):
        summary = [(_int(e.get("table_index")), _num(e.get("expenditures")), _num(e.get("profits")),
                    _str(e.get("notes"))) if isinstance(e, dict) else None for e in ts]
    return True, _num(obj.get("total_expenditures")), _num(obj.get("total_profits")), summary
