"""A plain-Python k-means over point lines, written from the rules, used to check the jobs."""

from __future__ import annotations

import collections
import math
import re

DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
INT = re.compile(r"[+-]?[0-9]+")


def parse_files(rows):
    """rows of (dataset, line_no, line) -> {dataset: dict(k, total, d, pts=[(line_no, vec)])}."""
    by = collections.defaultdict(list)
    for ds, ln, line in rows:
        by[ds].append((ln, line))
    out = {}
    for ds, lines in by.items():
        lines.sort()
        header = dict(lines).get(0)
        k = total = None
        if header is not None:
            f = header.split(",")
            if len(f) == 2 and INT.fullmatch(f[0]) and INT.fullmatch(f[1]) and -(2**31) <= int(f[0]) < 2**31:
                k, total = int(f[0]), int(f[1])
        counts = collections.Counter(len(line.split(",")) for ln, line in lines if ln > 0 and line != "")
        d = min(counts, key=lambda n: (-counts[n], n)) if counts else None
        pts = []
        for ln, line in lines:
            if ln == 0 or line == "":
                continue
            f = line.split(",")
            if len(f) == d and all(DEC.fullmatch(x) and math.isfinite(float(x)) for x in f):
                pts.append((ln, [float(x) for x in f]))
        out[ds] = dict(k=k, total=total, d=d, pts=pts)
    return out


def sq_dist(p, c):
    s = 0.0
    for a, b in zip(p, c):
        s += (a - b) * (a - b)
    return s


def nearest(p, centers):
    return min(range(len(centers)), key=lambda j: (sq_dist(p, centers[j]), j))


def lloyd(pts, centers, tol=0.0, max_iter=100):
    """Returns (centers, sizes, iterations, converged, trace of (centers, sizes, changed))."""
    centers = [list(c) for c in centers]
    trace = []
    for it in range(1, max_iter + 1):
        k = len(centers)
        sums = [[0.0] * len(centers[0]) for _ in range(k)]
        n = [0] * k
        for _, p in pts:
            j = nearest(p, centers)
            n[j] += 1
            for i, v in enumerate(p):
                sums[j][i] += v
        new, changed = [], []
        for j in range(k):
            c = [s / n[j] for s in sums[j]] if n[j] else list(centers[j])
            moved = any((abs(a - b) > tol) if tol else (a != b) for a, b in zip(c, centers[j]))
            new.append(c)
            changed.append(n[j] > 0 and moved)
        trace.append((new, n, changed))
        centers = new
        if not any(changed):
            return centers, n, it, True, trace
    return centers, n, max_iter, False, trace
