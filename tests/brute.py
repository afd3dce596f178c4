"""Plain-Python versions of the rules, used by the tests (small inputs only)."""

from __future__ import annotations

import json

from pyspark.sql import types as T


class _Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("duplicate key")
    return dict(pairs)


def _mismatch(value, dt: T.DataType) -> bool:
    if value is None:
        return False
    if isinstance(dt, T.StructType):
        if not isinstance(value, dict):
            return True
        names = {f.name: f.dataType for f in dt.fields}
        return any(_mismatch(v, names[k]) for k, v in value.items() if k in names)
    if isinstance(dt, T.ArrayType):
        if not isinstance(value, list):
            return True
        return any(_mismatch(v, dt.elementType) for v in value)
    if isinstance(dt, T.LongType):
        return isinstance(value, bool) or not isinstance(value, int) or not (-(2**63) <= value < 2**63)
    if isinstance(dt, T.DoubleType):
        return isinstance(value, bool) or not isinstance(value, (int, float))
    return isinstance(value, (bool, dict, list))  # only a number may stand where text is due


def _unknown(value, dt: T.DataType, prefix: str) -> list[str]:
    out: list[str] = []
    if isinstance(dt, T.StructType) and isinstance(value, dict):
        names = {f.name: f.dataType for f in dt.fields}
        for k, v in value.items():
            if k not in names:
                out.append(prefix + k)
            else:
                child = names[k]
                if isinstance(child, T.StructType):
                    out += _unknown(v, child, f"{prefix}{k}.")
                elif isinstance(child, T.ArrayType) and isinstance(child.elementType, T.StructType) and isinstance(v, list):
                    for e in v:
                        out += _unknown(e, child.elementType, f"{prefix}{k}[].")
    return out


def rescue_reason(text: str, schema: T.StructType) -> tuple[str | None, list[str]]:
    """(reason, unknown paths) of one document, by the rules of the rescue parser."""
    try:
        doc = json.loads(text, object_pairs_hook=_no_duplicates)
    except (ValueError, _Duplicate):
        return "malformed", []
    if not isinstance(doc, dict) or _mismatch(doc, schema):
        return "type_mismatch", []
    unknown = sorted(set(_unknown(doc, schema, "")))
    return ("unknown_field", unknown) if unknown else (None, [])


def scd2_versions(rows: list[dict], key: str, seq: str, order: list[str], track: list[str] | None,
                  columns: list[str]) -> list[tuple]:
    """History by the plain rules: one row per (key, seq) by greatest ``order``, then versions."""
    def sort_key(r):
        return tuple((r[c] is not None, r[c]) for c in order)

    kept: dict = {}
    for r in rows:
        if r[key] is None or r[seq] is None:
            continue
        k = (r[key], r[seq])
        if k not in kept or sort_key(r) > sort_key(kept[k]):
            kept[k] = r
    out = []
    by_key: dict = {}
    for (k, s), r in kept.items():
        by_key.setdefault(k, []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: r[seq])
        versions = []
        for r in rs:
            if not versions or track is None or any(r[c] != versions[-1][c] for c in track):
                versions.append(r)
        for i, v in enumerate(versions):
            end = versions[i + 1][seq] if i + 1 < len(versions) else None
            out.append((k, *[v[c] for c in columns], v[seq], end))
    return sorted(out, key=repr)
