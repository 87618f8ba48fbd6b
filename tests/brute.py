"""Straightforward sequential versions of the keyed timer jobs, used as test oracles."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

_DIGITS = re.compile(r"^[0-9]+$")
_INT = re.compile(r"^-?[0-9]+$")


def valid_rows(rows):
    """rows: iterable of (sensor_id, ts, temperature, recv_seq) text tuples."""
    out = []
    for sid, ts, temp, seq in rows:
        if ts is None or temp is None:
            continue
        t, v = ts.strip(" "), temp.strip(" ")
        if not _DIGITS.match(t) or not _INT.match(v):
            continue
        iv = int(v)
        if not -2 ** 31 <= iv < 2 ** 31 or int(t) >= 2 ** 63:
            continue
        out.append((sid, int(t), iv, seq))
    return out


def by_key(rows):
    keyed = defaultdict(list)
    for sid, t, v, seq in rows:
        keyed[sid].append((t, seq, v))
    for k in keyed:
        keyed[k].sort()
    return keyed


def rising(rows, delay=5000):
    out = Counter()
    for sid, rs in by_key(rows).items():
        prev = None
        pending = None  # (due, seq, temp)
        for t, seq, v in rs:
            if pending and pending[0] <= t:
                out[(sid, pending[0], pending[1], pending[2])] += 1
                pending = None
            if prev is not None:
                if v > prev:
                    if pending is None:
                        pending = (t + delay, seq, v)
                else:
                    pending = None
            prev = v
        if pending:
            out[(sid, pending[0], pending[1], pending[2])] += 1
    return out


def debounce(rows, delay=5000):
    out = Counter()
    keyed = defaultdict(list)
    for sid, t, seq in rows:
        keyed[sid].append((t, seq))
    for sid, rs in keyed.items():
        rs.sort()
        pending = None  # [due, seq, count]
        for t, seq in rs:
            if pending and pending[0] <= t:
                out[(sid, pending[0], pending[1], pending[2])] += 1
                pending = None
            if pending is None:
                pending = [t + delay, seq, 1]
            else:
                pending[2] += 1
        if pending:
            out[(sid, pending[0], pending[1], pending[2])] += 1
    return out


def delta(rows, threshold=10):
    out = Counter()
    for sid, rs in by_key(rows).items():
        ref = None
        mx = None
        for t, seq, v in rs:
            mx = v if mx is None else max(mx, v)
            if ref is None:
                ref = v
                continue
            if v - ref > threshold:
                out[(sid, seq, t, ref, v, mx)] += 1
                ref = v
    return out


# --- product mutations -------------------------------------------------------------------

import json
from decimal import ROUND_HALF_UP, Decimal

FIELDS = ("title", "price", "category_id")


def _bad_constant(_):
    raise ValueError("not JSON")


def conform(payload):
    """(values, missing, error, present) for one payload text."""
    if payload is None:
        return {f: None for f in FIELDS}, list(FIELDS), None, set()
    try:
        obj = json.loads(payload, parse_float=Decimal, parse_constant=_bad_constant)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS}, None, "bad_payload", set()
    present = {f for f in FIELDS if f in obj}
    missing = [f for f in FIELDS if f not in obj]
    vals, wrong = {}, False
    t = obj.get("title")
    if "title" in obj and t is not None and not isinstance(t, str):
        wrong = True
    vals["title"] = t if isinstance(t, str) else None
    p = obj.get("price")
    pv = None
    if "price" in obj and p is not None:
        if isinstance(p, bool) or not isinstance(p, (int, Decimal)):
            wrong = True
        else:
            q = Decimal(p).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            if abs(q) >= Decimal("1e8"):
                wrong = True
            else:
                pv = q
    vals["price"] = pv
    c = obj.get("category_id")
    cv = None
    if "category_id" in obj and c is not None:
        if isinstance(c, bool) or not isinstance(c, int) or not -2 ** 31 <= c < 2 ** 31:
            wrong = True
        else:
            cv = c
    vals["category_id"] = cv
    if wrong:
        return {f: None for f in FIELDS}, missing, "wrong_type", present
    return vals, missing, None, present


def apply_mutations(dim_rows, mutation_rows):
    """dim_rows: dicts of product_dim; mutation_rows: dicts of product_mutations.
    Returns (table dict item_id -> row dict, rejected list of (seq, item_id, op, reason))."""
    table = {r["item_id"]: dict(r) for r in dim_rows}
    rejected = []
    for m in sorted(mutation_rows, key=lambda r: r["mutation_seq"]):
        op = (m["op"] or "").strip(" ").upper() if m["op"] is not None else None
        vals, missing, err, present = conform(m["payload"])
        item = m["item_id"]
        exists = item in table
        reason = None
        if item is None:
            reason = "null_key"
        elif op not in ("INSERT", "UPDATE", "UPSERT", "DELETE"):
            reason = "bad_op"
        elif err == "bad_payload" or (m["payload"] is None and op != "DELETE"):
            reason = "bad_payload"
        elif err == "wrong_type":
            reason = "wrong_type"
        elif op == "INSERT" and exists:
            reason = "duplicate_insert"
        elif op in ("UPDATE", "DELETE") and not exists:
            reason = "missing_key"
        elif (op == "INSERT" or (op == "UPSERT" and not exists)) and len(present) < 3:
            reason = "missing_field"
        if reason:
            rejected.append((m["mutation_seq"], item, m["op"], reason))
            continue
        if op == "DELETE":
            del table[item]
        elif op == "INSERT" or (op == "UPSERT" and not exists):
            table[item] = {"item_id": item, "brand": None, "updated_at": m["mutated_at"], **vals}
        else:
            row = table[item]
            for f in FIELDS:
                if f in present:
                    row[f] = vals[f]
            row["updated_at"] = m["mutated_at"]
    return table, rejected


# --- partitioned user table --------------------------------------------------------------

import datetime as _dt


def _pre_key(r):
    u = r["update_time"]
    return (u is not None, u or _dt.date.min, r["write_seq"])


def lake_commits(rows):
    """Rows deduplicated on (commit_time, write_seq), grouped per commit in order."""
    seen = {}
    for r in rows:
        seen[(r["commit_time"], r["write_seq"])] = r
    by_commit = defaultdict(list)
    for (c, _), r in seen.items():
        by_commit[c].append(r)
    return [(c, by_commit[c]) for c in sorted(by_commit)]


def lake_reduce(batch):
    red = {}
    for r in batch:
        k = (r["partition_path"], r["id"])
        if k not in red or _pre_key(r) > _pre_key(red[k]):
            red[k] = r
    return red


def lake_apply(rows, upto=None):
    """Replay commits in order; returns {(partition_path, id): row with commit_time}."""
    table = {}
    for c, batch in lake_commits(rows):
        if upto is not None and c > upto:
            break
        op = batch[0]["write_op"]
        red = lake_reduce(batch)
        if op == "insert_overwrite_table":
            table = {}
        elif op == "insert_overwrite":
            parts = {r["partition_path"] for r in batch}
            table = {k: v for k, v in table.items() if k[0] not in parts}
        for k, r in red.items():
            if op == "delete":
                table.pop(k, None)
                continue
            if op == "upsert" and k in table:
                old, new = table[k]["update_time"], r["update_time"]
                if new is None and old is not None:
                    continue
                if new is not None and old is not None and new < old:
                    continue
            table[k] = {**r, "commit_time": c}
    return table
