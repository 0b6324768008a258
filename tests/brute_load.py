"""A plain-Python loader written straight from the load rules, used to check the Spark jobs.

It reads a small export_lines table whole, so it only suits test data.
"""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

from ledgerline.sources.schemas import REGISTRY

MDY = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def read_lines(data_dir):
    t = pq.read_table(f"{data_dir}/export_lines.parquet").to_pylist()
    files = {}
    for r in t:
        files.setdefault(r["path"], {})[r["line_no"]] = bytes(r["line"])
    return files


def split(b: bytes):
    try:
        text = b.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text.strip("\r").split("\t")


def target_of(path):
    m = re.search(r"([^/]+)_CD\.TSV$", path)
    return m.group(1).lower() if m else None


def real_day(text):
    try:
        dt.date.fromisoformat(text)
        return bool(ISO.match(text))
    except ValueError:
        return False


def mdy_iso(x):
    m = MDY.match(x)
    if not m:
        return x
    mo, d, y = m.groups()
    return f"{y}-{mo.zfill(2)}-{d.zfill(2)}"


def converts(v, kind):
    if v is None:
        return True
    t = v.strip(" ")
    if kind in ("int", "bigint"):
        if not re.match(r"^-?[0-9]+$", t):
            return False
        lim = 2**31 if kind == "int" else 2**63
        return -lim <= int(t) < lim
    if kind == "decimal":
        if not re.match(r"^-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$", t):
            return False
        whole = t.lstrip("-").split(".")[0]
        return len(whole) <= 10
    if kind in ("date", "datetime"):
        if ISO.match(t):
            return real_day(t)
        if MDY.match(t):
            return real_day(mdy_iso(t))
        return False
    return True


def breaks(v, kind, length):
    if v is None:
        return False
    t = v.strip(" ")
    if kind == "date":
        return not ISO.match(t)
    if kind == "varchar":
        return len(v.strip()) > length
    if kind == "int":
        return not re.match(r"^-?[0-9]*$", t)
    return False


def realign(fields, header):
    s = len(fields) - len(header)
    if s <= 0:
        return fields
    f = list(fields)
    for p, h in enumerate(header):
        if not h.endswith("_naml") or f[p] != "":
            continue
        q = p
        while q < len(f) and f[q] == "":
            q += 1
        if q == len(f):
            continue
        r = q - p
        if r <= s:
            del f[p:q]
            s -= r
    return f


def repair(target, fields, header):
    w = len(header)
    f = list(fields)
    if target == "cvr2_registration" and len(f) == w + 1 and f[7] == "" and re.match(r"^[CLE]?[0-9]+$", f[8]):
        f.pop(7)
    if target == "cvr_registration" and len(f) == w + 1 and (f[0], f[1]) in (("1719434", "0"), ("2329423", "0")):
        f.pop(38)
    if target == "rcpt" and len(f) > 63 and all(re.match(r"^[0-9]+$", f[i]) for i in (0, 5, 20, 21)):
        while len(f) > 63 and f[-1] == "":
            f.pop()
    return realign(f, header)


STITCH = {"filername": (6, 12), "names": (2, 9)}


def load(data_dir):
    """Per path: summary, typed text values of accepted records and reasons of rejected ones."""
    out = {}
    for path, lines in read_lines(data_dir).items():
        target = target_of(path)
        header = [h.lower() for h in split(lines[1])]
        cols = {c.name: c for c in REGISTRY.get(target, [])}
        split_lines = {n: split(b) for n, b in lines.items()}
        absorbed, records = set(), {}
        rule = STITCH.get(target)
        for n in sorted(split_lines):
            if n == 1 or n in absorbed:
                continue
            f = split_lines[n]
            if f is not None and rule and len(f) == rule[0]:
                nxt = split_lines.get(n + 1)
                if nxt is not None and len(nxt) == rule[1]:
                    f = f + nxt[1:]
                    absorbed.add(n + 1)
            records[n] = f
        accepted, reasons = {}, {}
        for n, f in records.items():
            if f is None:
                reasons[n] = "utf8"
                continue
            f = repair(target, f, header)
            if len(f) != len(header):
                reasons[n] = "width"
                continue
            kinds = [cols[h].kind for h in header]
            vals = [mdy_iso(x) if k in ("date", "datetime") else x for x, k in zip(f, kinds)]
            vals = [None if x == "" else x for x in vals]
            bad = any(breaks(v, cols[h].kind, cols[h].length) or not converts(v, cols[h].kind)
                      for v, h in zip(vals, header))
            if bad:
                reasons[n] = "type"
            else:
                accepted[n] = dict(zip(header, vals))
        out[path] = dict(target=target, num_read=len(lines), num_loaded=len(accepted), num_rejected=len(reasons),
                         num_absorbed=len(absorbed), accepted=accepted, reasons=reasons, header=header)
    return out
