"""Plain Python versions of the text operators, for small inputs."""

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text, lower=False):
    text = text or ""
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def runs(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def mark(starts, width, n):
    gone = [False] * n
    for i in starts:
        gone[i : i + width] = [True] * width
    return gone


def near_components(rows, ngram, percent):
    sets = {}
    for doc, text in rows:
        own = words(text, lower=True)
        sets[doc] = frozenset(runs(own, ngram)) or (frozenset([tuple(own)]) if own else frozenset())
    parent = {doc: doc for doc in sets}

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc: (len(sets[doc]), root(doc)) for doc in sets}


def repeated_passages(rows, width):
    first = {}
    for doc, text in sorted(rows):
        for run in runs(words(text), width):
            first.setdefault(run, doc)
    found = {}
    for doc, text in rows:
        own = words(text)
        gone = mark([i for i, run in enumerate(runs(own, width)) if first[run] < doc], width, len(own))
        found[doc] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))
    return found


def repeated_bytes(texts, length):
    data = [(text or "").encode() for text in texts]
    count = Counter(x[i : i + length] for x in data for i in range(len(x) - length + 1))
    found = []
    for x in data:
        gone = mark([i for i in range(len(x) - length + 1) if count[x[i : i + length]] > 1], length, len(x))
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        found.append((len(x), sum(gone), spans, bytes(b for b, g in zip(x, gone) if not g)))
    return found


def quality_counts(text):
    text = text or ""
    own, seen, repeated = words(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    count = Counter(runs(own, 5))
    again = sum(mark([i for i, run in enumerate(runs(own, 5)) if count[run] > 1], 5, len(own)))
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(own), sum(map(len, own)), symbols, repeated, again, len(own) < 10 or 100 * again > 20 * len(own)


def source_targets(sizes, weights, share, most):
    """Share words by weight; sources that are full hand the rest on."""
    full, total = {}, share * sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in full]
        rest, weight = total - sum(full.values()), sum(weights[s] for s in free)
        wanted = {s: rest * weights[s] / weight for s in free}
        over = [s for s in free if wanted[s] > most * sizes[s]]
        if not over:
            return full | wanted
        full |= {s: most * sizes[s] for s in over}


def group(pairs):
    found = defaultdict(list)
    for key, value in pairs:
        found[key].append(value)
    return found
