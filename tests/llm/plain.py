"""Plain Python versions of what the corpus operators compute, one text at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits=3):
    """The smallest key reachable for each key of ``prints`` (key to fingerprint)."""
    label = {key: key for key in prints}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {key: root(key) for key in keys}


def passages(docs, benchmark, window=10):
    """For each text: n_words, n_hit and the sorted ids of the items found."""
    found = {}
    for item, text in benchmark:
        words = TERM.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(tuple(words[i : i + window]), set()).add(str(item))
    lengths = {len(w) for w in found}
    rows = []
    for text in docs:
        words = TERM.findall((text or "").translate(LOWER))
        hit, items = set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (window_items := found.get(tuple(words[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    items |= window_items
        rows.append((len(words), len(hit), sorted(items)))
    return rows


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets by source, the excess over each limit shared again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in order}
        over = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _code_points(kind, pattern, text, holds=lambda m: True, flags=0):
    return [(kind, *m.span()) for m in re.finditer(pattern, text, flags) if holds(m)]


def _digits(m):
    return re.sub(r"[^0-9]", "", m[0])


def _luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_data(text):
    text = text or ""
    found = _code_points("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    found += _code_points(
        "ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(p) <= 255 for p in m[0].split("."))
    )
    found += _code_points(
        "card", r"[0-9]([\x20-]?[0-9])+", text, lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))
    )
    found += _code_points("phone", r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 10 <= len(_digits(m)) <= 15)
    return sorted(found, key=lambda s: s[1])


def secrets(text):
    text = text or ""
    assigned = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = _code_points("assign", assigned, text, lambda m: len(m[2]) >= 12, re.A | re.I)
    found += _code_points("access", r"AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 18)
    found += _code_points("hex", r"[0-9a-f]+", text, lambda m: len(m[0]) >= 16)
    return sorted(found, key=lambda s: s[1])


def span_text(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
