"""Plain-Python versions of the operators' exact results, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

SPACE = "\x20\x09-\x0D"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def quality(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACE}]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def benchmark_words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))


def contamination(text, items):
    """items: (item_id, text)."""
    words, hit, found = benchmark_words(text), set(), set()
    for item, item_text in items:
        w = benchmark_words(item_text)
        size = min(10, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(words) - size + 1):
            if windows and tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit)


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (1 + i % 2)
        total += x - 9 if x > 9 else x
    return total % 10 == 0


def personal_data(text):
    text, spans = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    for k, (kind, pattern, good) in enumerate(kinds):
        spans += [(m.start(), k, kind, m.end()) for m in re.finditer(pattern, text) if good(m.group())]
    counts = Counter(s[2] for s in spans)
    return (*(counts[k[0]] for k in kinds), sha256(",".join(f"{k}:{b}:{e}" for b, _, k, e in sorted(spans))))


def shingles(text, size):
    words = re.findall(f"[^{SPACE}]+", (text or "").translate(_LOWER))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def near_groups(docs, size=4):
    """docs: (doc_id, text) -> {doc_id: (set size, component)}."""
    sets = {i: shingles(t, size) for i, t in docs}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            holders[x].add(i)
    shared = Counter(p for ids in holders.values() for p in combinations(sorted(ids), 2))
    for (a, b), n in shared.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            ra, rb = sorted((root(a), root(b)))
            parent[rb] = ra
    return {i: (len(s), root(i)) for i, s in sets.items()}


def repeats_removed(docs, size=50):
    """docs: (doc_id, text) in any order -> {doc_id: (n_bytes, n_removed, n_spans, kept_sha256)}."""
    first, out = {}, {}
    texts = sorted((i, (t or "").encode()) for i, t in docs)
    for i, b in texts:
        for s in range(len(b) - size + 1):
            first.setdefault(b[s:s + size], i)
    for i, b in texts:
        gone = bytearray(len(b))
        for s in range(len(b) - size + 1):
            if first[b[s:s + size]] < i:
                gone[s:s + size] = b"\x01" * size
        runs = len(re.findall(b"\x01+", bytes(gone)))
        out[i] = (len(b), sum(gone), runs, sha256(bytes(c for c, g in zip(b, gone) if not g)))
    return out
