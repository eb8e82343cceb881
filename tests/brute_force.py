"""Plain-Python versions of the line rules, used to check the Spark plans.

They process one line at a time with ordinary loops, following the written
rules literally, so they are slow but easy to read.
"""

from __future__ import annotations

import math
import re
import string

LINE_BREAK = re.compile(r"\r\n|\r|\n")
WORD = re.compile(r"[#@]?[^\W]+", re.UNICODE)


def lines_of(text):
    if text is None:
        return []
    return LINE_BREAK.split(text)


def space_tokens(line):
    return line.split(" ")


def norm(token):
    return token.strip("#").lower()


def watched(line, watch, stop):
    out = []
    for tok in space_tokens(line):
        if tok in watch:
            tag = norm(tok)
            if tag not in stop:
                out.append(tag)
    return out


def line_topic(line, dictionary):
    """dictionary: list of (keyword, topic, rank)."""
    best = {}
    for kw, topic, rank in dictionary:
        if kw not in best or rank < best[kw][1]:
            best[kw] = (topic, rank)
    for tok in space_tokens(line):
        n = norm(tok)
        if n in best:
            return best[n][0]
    return ""


def scoring_tokens(line):
    out = []
    for piece in line.split():
        if len(piece) < 2:
            continue
        stripped = piece.strip(string.punctuation)
        out.append(piece if len(stripped) < 2 else stripped)
    return out


def is_caps(token):
    return token.upper() == token and token.lower() != token


def compound(line, lexicon, boosters, negators):
    toks = scoring_tokens(line)
    low = [t.lower() for t in toks]
    caps = [is_caps(t) for t in toks]
    cap_diff = any(not c for c in caps)
    but = low.index("but") if "but" in low else -1
    total = 0.0
    for i, w in enumerate(low):
        if w in boosters or w in negators:
            continue
        v = lexicon.get(w, 0.0)
        if v == 0:
            continue
        if caps[i] and cap_diff:
            v += math.copysign(0.733, v)
        for k, weight in ((1, 1.0), (2, 0.95), (3, 0.9)):
            j = i - k
            if j < 0 or v == 0:
                continue
            if low[j] in boosters:
                v += math.copysign(1.0, v) * boosters[low[j]] * weight
            if low[j] in negators:
                v *= negators[low[j]]
        if but >= 0:
            if i < but:
                v *= 0.5
            elif i > but:
                v *= 1.5
        total += v
    s = round(total, 9)
    if s != 0:
        emphasis = min(line.count("!"), 4) * 0.292
        q = line.count("?")
        if q > 3:
            emphasis += 0.96
        elif q > 1:
            emphasis += q * 0.18
        s = s + emphasis if s > 0 else s - emphasis
    return round(s / math.sqrt(s * s + 15), 4)


def label(c, pos=0.3, neg=-0.3):
    return "pos" if c > pos else "neg" if c < neg else "neu"


def subscription_words(text):
    if not text:
        return []
    return re.findall(r"[#@]?[^\W]+", text.lower())


def expand_keywords(lines, dictionary, min_lines=20, min_share=0.6, max_rounds=10):
    """Adopted (keyword, topic, round, lines) by repeated co-occurrence rounds."""
    import collections
    ranks = {topic: rank for _, topic, rank in dictionary}
    added = []
    for round_no in range(1, max_rounds + 1):
        known = {kw for kw, _, _ in dictionary}
        holding, by_topic = collections.Counter(), collections.Counter()
        for line in lines:
            topic = line_topic(line, dictionary)
            tags = {norm(t) for t in space_tokens(line) if t.startswith("#")} - {""} - known
            for tag in tags:
                holding[tag] += 1
                if topic:
                    by_topic[(tag, topic)] += 1
        new = [(tag, topic, round_no, holding[tag]) for (tag, topic), n in by_topic.items()
               if holding[tag] >= min_lines and n >= min_share * holding[tag]]
        if not new:
            break
        added += new
        dictionary = dictionary + [(tag, topic, ranks[topic]) for tag, topic, _, _ in new]
    return sorted(added)


def strict_json(value):
    """(ok, document): one strict JSON value, no duplicate keys, no trailing text."""
    import json

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(items)

    def refuse(name):
        raise ValueError(name)

    try:
        return True, json.loads(value, object_pairs_hook=pairs, parse_constant=refuse)
    except (ValueError, RecursionError):
        return False, None


def reject_reason(value):
    ok, doc = strict_json(value)
    if not ok:
        return "bad_json"
    if not isinstance(doc, dict) or "text" not in doc:
        return "missing_text"
    if not isinstance(doc["text"], str):
        return "non_string_text"
    return None


def is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def feed_post(value):
    """(lang, lon, lat, text) of a valid message."""
    doc = strict_json(value)[1]
    lang = doc.get("lang") if isinstance(doc.get("lang"), str) else None
    coords = doc.get("coordinates")
    lon = lat = None
    if isinstance(coords, list) and len(coords) == 2 and all(is_number(c) for c in coords):
        lon, lat = float(coords[0]), float(coords[1])
    return lang, lon, lat, doc["text"]


def in_box(lon, lat, box=(-130.0, -20.0, 100.0, 50.0)):
    return lon is not None and lat is not None and box[0] <= lon <= box[2] and box[1] <= lat <= box[3]
