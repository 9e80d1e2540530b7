"""Plain Python versions of the corpus operators, for comparison on small tables. A table is a list of (doc_id, text)."""

import re
from collections import Counter, defaultdict

SPACE = " \t\n\x0b\x0c\r"


def words(text, lower=False):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in found] if lower else found


def dedup_lines(rows):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def near_duplicates(rows):
    sets = {}
    for doc_id, text in rows:
        w = words(text, lower=True)
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    holders, group = defaultdict(list), {doc_id: doc_id for doc_id in sets}
    for doc_id, found in sets.items():
        for x in found:
            holders[x].append(doc_id)

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, found in sets.items():
        for b, both in Counter(y for x in found for y in holders[x] if y > a).items():
            if 100 * both >= 75 * (len(found) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {doc_id: (len(found), root(doc_id), root(doc_id) == doc_id) for doc_id, found in sets.items()}


def remove_passages(rows, size=20):
    texts = {doc_id: words(text) for doc_id, text in rows}
    seen, out = set(), {}
    for doc_id in sorted(texts):
        w = texts[doc_id]
        gone = set()
        for i in range(len(w) - size + 1):
            window = tuple(w[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc_id] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def measures(text):
    w = words(text)
    windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    again = {j for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def find_leaks(documents, items, similarity=0.75, size=5):
    """Best similarity of each document and item, over all passages of the item's size."""
    shingles = lambda text: [tuple(w[i : i + size]) for w in [words(text, lower=True)] for i in range(len(w) - size + 1)]
    out = {}
    for doc_id, text in documents:
        own = shingles(text)
        for item_id, item in items:
            other = Counter(shingles(item))
            width = min(other.total(), len(own))
            for i in range(len(own) - width + 1) if width else ():
                both = (Counter(own[i : i + width]) & other).total()
                alike = both / (width + other.total() - both)
                if alike >= similarity and alike > out.get((doc_id, item_id), (0,))[0]:
                    out[doc_id, item_id] = (alike, i)
    return out
