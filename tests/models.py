"""Plain-Python models of the rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import math

NUMBER = (int, float)


def strict_json(raw: bytes | None):
    """(ok, value): the payload parsed as exactly one JSON value, Python's standard parser."""
    if raw is None:
        return False, None
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    if not text.strip():
        return False, None

    def no_constants(name):
        raise ValueError(name)

    try:
        return True, json.loads(text, parse_constant=no_constants)
    except ValueError:
        return False, None


def _is_number(v) -> bool:
    return isinstance(v, NUMBER) and not isinstance(v, bool)


def _vec(obj, name):
    v = obj.get(name)
    if not isinstance(v, dict) or not _is_number(v.get("x")) or not _is_number(v.get("y")):
        return None
    return float(v["x"]), float(v["y"])


def decode_speedboat(raw: bytes | None, velocity: bool = True):
    """The typed fields of a valid speedboat (or, without velocity, sailboat) payload, else None."""
    ok, obj = strict_json(raw)
    if not ok or not isinstance(obj, dict):
        return None
    name, ts = obj.get("Name"), obj.get("Timestamp")
    if not isinstance(name, str) or not _is_number(ts):
        return None
    pos = _vec(obj, "Position")
    if pos is None:
        return None
    out = {"name": name, "x": pos[0], "y": pos[1], "t": float(ts)}
    if velocity:
        vel = _vec(obj, "Velocity")
        if vel is None:
            return None
        out["vx"], out["vy"] = vel
    return out


def sequential_flags(rows, threshold: float = 10.0):
    """Collision flags by the sequential rule: rows sorted in arrival order, last position per name."""
    last = {}
    flags = {}
    for r in rows:
        hit = False
        if math.isfinite(r["x"]) and math.isfinite(r["y"]):
            for other, (ox, oy) in last.items():
                if other != r["name"] and math.isfinite(ox) and math.isfinite(oy) \
                        and math.hypot(r["x"] - ox, r["y"] - oy) < threshold:
                    hit = True
                    break
        flags[r["key"]] = hit
        last[r["name"]] = (r["x"], r["y"])
    return flags
