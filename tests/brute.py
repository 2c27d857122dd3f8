"""Plain-Python statements of the job's rules, used to check the Spark jobs.

Everything here works row by row on small inputs; it is slow on purpose and
written straight from the rules, sharing no code with the library.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

NEGATIVE = {"anger", "disgust", "fear", "negative", "sadness"}
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
SIX = Decimal("0.000001")


def parse_number(s):
    if s is None:
        return None
    t = s.strip(" \t\r\n")
    if not NUMBER.match(t):
        return None
    return Decimal(t).quantize(SIX, rounding=ROUND_HALF_UP)


def lexicons(files):
    """files: name -> list of (line_no, line).  Returns {(lexicon, term): Decimal}."""
    out = {}
    for name in ("emotion", "hashtag"):
        sums = defaultdict(Decimal)
        for _, line in files[name]:
            f = line.split("\t")
            if len(f) < 3:
                continue
            v = parse_number(f[2])
            if v is None:
                continue
            term, label = (f[0], f[1]) if name == "emotion" else (f[1], f[0])
            if name == "emotion" and v == 0:
                continue
            if label in NEGATIVE:
                v = -abs(v)
            sums[term] += v
        for t, v in sums.items():
            out[(name, t)] = v
    for name, sep, need, vi in (("polarity", "\t", 2, 1), ("affect", ",", 4, 3)):
        last = {}
        for no, line in sorted(files[name]):
            f = line.split(sep)
            if len(f) < need:
                continue
            v = parse_number(f[vi])
            if v is None:
                continue
            term = f[0].replace("#", "") if name == "polarity" else f[0]
            last[term] = v
        for t, v in last.items():
            out[(name, t)] = v
    return out


def stopwords(lines):
    return {p for _, line in lines for p in line.split(",") if p != ""}


def tokens(text, stops):
    out = []
    for pos, piece in enumerate(text.lower().split(" ")):
        if piece == "" or piece.startswith(("t.", "http", "@", "#")) or piece in stops:
            continue
        out.append((pos, piece))
    return out


WORD = re.compile(r"[^\W_]+")


def track_ids(text, tracks):
    if text is None:
        return []
    lt = text.lower()
    tw = set(WORD.findall(lt))
    hit = []
    for tid, phrase, mode, active in tracks:
        if not active:
            continue
        lp = phrase.lower()
        if mode == "words":
            pw = set(WORD.findall(lp))
            if pw and pw <= tw:
                hit.append(tid)
        elif mode == "phrase" and lp in lt:
            hit.append(tid)
    return hit


def java_double(x):
    """Java's Double.toString for ordinary magnitudes."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    r = repr(x)
    if 1e-3 <= abs(x) < 1e7:
        if "e" in r:
            r = format(x, "f")
        return r if "." in r else r + ".0"
    m, e = ("%r" % x).split("e") if "e" in r else (r, "0")
    if "." not in m:
        m += ".0"
    return f"{m}E{int(e)}"


def rate(posts, lex, stops, tracks, rule="anchored"):
    """posts: iterable of dicts.  Returns {post_id: dict(scores, ratings, place, ...)}."""
    names = ("emotion", "hashtag", "polarity", "affect")
    out = {}
    for p in posts:
        t = p["text"]
        if t is None or p["lang"] != "en" or t.startswith("RT"):
            continue
        if not track_ids(t, tracks):
            continue
        if p["post_id"] in out:
            continue
        scores = {n: Decimal(0).quantize(SIX) for n in names}
        for _, tok in tokens(t, stops):
            for n in names:
                if (n, tok) in lex:
                    scores[n] += lex[(n, tok)]
        pos = sum(1 for n in names if scores[n] > 0)
        neg = sum(1 for n in names if scores[n] < 0)
        if rule == "anchored":
            if scores["hashtag"] < 0:
                r = float((2 * pos > 4) - (2 * pos < 4))
            else:
                r = 1.0 if pos > 0 else 0.0
        else:
            r = float((pos > neg) - (pos < neg))
        place = "NONE"
        if p["lat"] is not None and p["lon"] is not None:
            place = f"{java_double(p['lat'])} {java_double(p['lon'])}"
        out[p["post_id"]] = dict(p, scores=scores, ratings=r, place=place)
    return out


def majority_label(labels):
    c = Counter(labels)
    top = max(c.values())
    best = [k for k, v in c.items() if v == top]
    return (best[0] if len(best) == 1 else None), top
