"""Brute-force versions of what the corpus operators compute, in plain Python."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes, links):
    """Smallest node reachable from each node."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    width = min(5, len(words))
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()


def near_texts(rows, percent=75):
    """``(id, n_shingles, component, kept)`` of ``(id, text)`` rows, from all pairs that share a shingle."""
    sets = [shingles(t) for _, t in rows]
    holders = defaultdict(list)
    for k, own in enumerate(sets):
        for s in own:
            holders[s].append(k)
    shared = Counter(pair for held in holders.values() for pair in combinations(held, 2))
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    found = components(range(len(rows)), links)
    names = defaultdict(list)
    for k, c in found.items():
        names[c].append(rows[k][0])
    out = []
    for k, (i, _) in enumerate(rows):
        first = min(names[found[k]])
        out.append((i, len(sets[k]), first, i == first))
    return Counter(out)


def near_vectors(rows, least=0.98):
    """``(id, n_links, component, kept)`` of ``(id, vector, label)`` rows, from all pairs."""
    fine = [k for k, (_, v, label) in enumerate(rows) if label is not None and v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = []
    for a, b in combinations(fine, 2):
        if rows[a][2] == rows[b][2] and len(rows[a][1]) == len(rows[b][1]):
            x, y = np.array(rows[a][1], float), np.array(rows[b][1], float)
            if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links.append((a, b))
    degree, found = Counter(k for pair in links for k in pair), components(range(len(rows)), links)
    names = defaultdict(list)
    for k, c in found.items():
        names[c].append(rows[k][0])
    return Counter((i, degree[k], min(names[found[k]]), i == min(names[found[k]])) for k, (i, _, _) in enumerate(rows))


def measures(text):
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def targets(sizes, weights, share=1.5, most=2.0):
    """Words wanted per source, by sharing what is over again and again."""
    full, want = set(), {}
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        want = {s: most * sizes[s] if s in full else weights[s] * left / weight for s in sizes}
        over = {s for s in sizes if want[s] > most * sizes[s] + 1e-9}
        if not over:
            return want
        full |= over
