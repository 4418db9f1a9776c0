"""Plain-Python versions of the operators, for small inputs."""

from __future__ import annotations

import hashlib
import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def lower(text: str | None) -> str:
    return (text or "").translate(ASCII_LOWER)


def overlap(documents, benchmark, window=13):
    """{doc_id: (n_words, n_hit, sorted item names)}"""
    windows = {}
    for item, text in benchmark:
        words = WORD.findall(lower(text))
        if item is None or not words:
            continue
        size = min(window, len(words))
        for k in range(len(words) - size + 1):
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    out = []
    for doc_id, text in documents:
        words = WORD.findall(lower(text))
        hit, items = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        names = ",".join(sorted(map(str, items)))
        out.append((doc_id, len(words), len(hit), len(items), hashlib.sha256(names.encode()).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(words)))
    return out


def similar(documents, words_each, percent):
    """[(doc_id, n_shingles, component_id)]"""
    sets = []
    for _, text in documents:
        words = SPACED.findall(lower(text))
        size = min(words_each, len(words))
        sets.append({tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set())
    top = list(range(len(sets)))

    def find(x):
        while top[x] != x:
            x = top[x]
        return x
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                top[find(a)] = find(b)
    least = {}
    for k, (doc_id, _) in enumerate(documents):
        if doc_id is not None:
            least[find(k)] = min(doc_id, least.get(find(k), doc_id))
    return [(doc_id, len(sets[k]), least.get(find(k))) for k, (doc_id, _) in enumerate(documents)]


def unrepeated(documents, length):
    """[(doc_id, n_bytes, n_removed, n_spans, kept)]"""
    texts = [(text or "").encode() for _, text in documents]
    times = {}
    for text in texts:
        for k in range(len(text) - length + 1):
            times[text[k:k + length]] = times.get(text[k:k + length], 0) + 1
    out = []
    for (doc_id, _), text in zip(documents, texts):
        gone = [False] * len(text)
        for k in range(len(text) - length + 1):
            if times[text[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc_id, len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g)))
    return out


def invented_texts(seed: int, n: int = 120) -> list[tuple[int | None, str | None]]:
    """Made-up rows for tests: prose of a few words, copies with and without
    small changes, shared passages, and odd rows."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdeéßñ") for _ in range(rnd.randint(1, 6))) for _ in range(60)]
    passage = " ".join(rnd.choice(words) for _ in range(40))
    rows: list[tuple[int | None, str | None]] = []
    for k in range(n):
        kind = rnd.random()
        if rows and kind < 0.15:
            text = rnd.choice(rows)[1]
        elif rows and kind < 0.45:
            parts = (rnd.choice(rows)[1] or "x").split(" ")
            for _ in range(rnd.randint(1, 3)):
                parts[rnd.randrange(len(parts))] = rnd.choice(words).upper()
            text = " ".join(parts)
        else:
            text = " ".join(rnd.choice(words) for _ in range(rnd.randint(1, 90)))
            if kind > 0.85:
                text += ". " + passage + "\n" + text[:30]
        rows.append((3 * k, text))
    rows += [(7, None), (8, ""), (None, rows[0][1]), (9, " \t\n "), (10, "a"), (11, "A"), (12, "ab " * 400), (12, "ab " * 400),
             (13, "日本語 テキスト 😀"), (None, None), (14, " ".join(words) * 30), rows[5]]
    return rows
