"""Plain-Python versions of the operators, for small inputs only."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from xxhash import xxh64_intdigest


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(nodes, links):
    """Smallest reachable node of each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def simhash(text, size=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = words_of(lowered)
    if not words:
        return 0
    shingles = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def simhash_groups(documents, distance=4):
    """{doc_id: (fingerprint, component)} of {doc_id: text}."""
    prints = {d: simhash(t) for d, t in documents.items()}
    ids = sorted(prints)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
             if (prints[a] ^ prints[b]).bit_count() <= distance]
    found = components(ids, links)
    return {d: (f"{prints[d]:016x}", found[d]) for d in ids}


def kept_words(documents, width=13):
    """{doc_id: (words, removed words, digest of the rest)} of {doc_id: text}."""
    first = {}
    for d in sorted(documents):
        words = words_of(documents[d])
        for k in range(len(words) - width + 1):
            first.setdefault(tuple(words[k:k + width]), d)
    out = {}
    for d, text in documents.items():
        words = words_of(text)
        gone = set()
        for k in range(len(words) - width + 1):
            if first[tuple(words[k:k + width])] < d:
                gone.update(range(k, k + width))
        rest = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[d] = (len(words), len(gone), sha256(rest.encode()).hexdigest())
    return out


def vector_links(rows, threshold=0.93):
    """{vec_id: (links, component)} of (vec_id, vector, label) rows."""
    groups = defaultdict(list)
    for name, vector, label in rows:
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            groups[label].append((name, np.array(vector, np.float64)))
    links = [(a, b) for group in groups.values() for k, (a, x) in enumerate(group) for b, y in group[k + 1:]
             if len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold]
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    found = components([r[0] for r in rows], links)
    return {r[0]: (count[r[0]], found[r[0]]) for r in rows}


def targets(sizes, weights=(5, 2, 1), most=3):
    """{source: target} of {source: size} by handing the excess out again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    held, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return held | {s: level * weight[s] for s in free}
        for s in over:
            held[s] = most * sizes[s]
            left -= held[s]
        free -= over
    return held


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def license_places(text, phrases):
    """(words, places, first, last, labels) of phrases given as {text: label}."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    hits = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
            if words[k:k + len(phrase.split())] == phrase.split()]
    places = [k for k, _ in hits]
    return (len(words), len(hits), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in hits})))


def ranked(documents, items, most=10):
    """(item, rank, doc_id, score) of {doc_id: text} for {item: text}."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t))
    counts = {d: c for d, t in documents.items() if (c := Counter(terms(t)))}
    total, length = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for d, c in counts.items():
            m = 10 + 90 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def collocations(rows, least, most=2000):
    """Result rows of (lang, text) rows."""
    found, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[k:k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    for lang, count in found.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in often.items():
            for n in range(2, len(p)):
                for k in range(len(p) - n + 1):
                    longer[p[k:k + n]] = max(longer[p[k:k + n]], a)
        best = []
        for p, a in often.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(best)[:most], 1)]
    return sorted(out)
