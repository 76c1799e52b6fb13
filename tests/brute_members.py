"""Line-by-line Python statements of the member jobs, for comparison with the Spark plans."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pandas as pd

_INT = re.compile(r"[+-]?[0-9]+")
MALE, FEMALE = "男", "女"


def java_split(line: str, sep: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def int32(text):
    if text is None or not _INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(1 << 31) <= v < (1 << 31) else None


def data_lines(members: pd.DataFrame):
    for file_name, line_no, raw in zip(members["file_name"], members["line_no"], members["raw"]):
        if line_no == 0:
            continue
        line = bytes(raw).decode("gbk", errors="replace")
        yield file_name, int(line_no), line, java_split(line, ",")


def bucket(g, t):
    return {(MALE, "6"): 0, (FEMALE, "6"): 1, (MALE, "5"): 2, (FEMALE, "5"): 3}.get((g, t), 4)


def segments(members):
    counts = Counter((f[3], f[4]) for _, _, _, f in data_lines(members) if len(f) >= 5)
    total = sum(counts.values())
    known = sum(n for (g, _), n in counts.items() if g in (MALE, FEMALE))
    return counts, total, known


def trend(prev, last):
    return "正增长率" if last > prev else ("负增长率" if last < prev else "平")


def trends(members):
    out = []
    for file_name, line_no, _, f in data_lines(members):
        if len(f) < 50:
            continue
        prev, last = int32(f[48]), int32(f[49])
        if prev is None or last is None:
            continue
        out.append((file_name, line_no, f[0], f[3], f[4], prev, last, trend(prev, last)))
    return out


def duplicates(members):
    lines = defaultdict(list)
    for file_name, _, line, f in data_lines(members):
        if len(f) >= 1:
            lines[f[0]].append((line, file_name))
    return {k: (len(v), len({x[0] for x in v}), len({x[1] for x in v})) for k, v in lines.items() if len(v) >= 2}


def records(members):
    out = {}
    for file_name, line_no, line, f in data_lines(members):
        if "�" in line or len(f) != 50:
            continue
        out[(file_name, line_no)] = (f[0], f[3], f[4], f[5], int32(f[8]), int32(f[48]), int32(f[49]))
    return out


def transcoded(members):
    return sorted(
        (bytes(raw).decode("gbk", errors="replace") for raw in members["raw"]), key=lambda s: s.encode("utf-8")
    )


def current_members(members):
    """member_id -> (tier, prev, last) from its greatest (file_name, line_no) line with 50 fields."""
    best = {}
    for file_name, line_no, _, f in data_lines(members):
        if len(f) != 50:
            continue
        version = (file_name.encode("utf-8"), line_no)
        if f[0] not in best or version > best[f[0]][0]:
            best[f[0]] = (version, (f[4], int32(f[48]), int32(f[49])))
    return {k: v[1] for k, v in best.items()}
