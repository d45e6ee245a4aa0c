"""The same answers as the corpus operators give, worked out one row at a time."""

from __future__ import annotations

import hashlib
import math
import re


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def chats(rows: list[tuple]) -> dict:
    """(conv_id, turn, role, text) -> conv_id: (n_turns, turns_sha256, loss_chars, loss_sha256)."""
    out = {}
    none_first = lambda v: (v is not None, v)
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1:] for r in rows if r[0] == conv), key=lambda r: tuple(map(none_first, r)))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        learned = "".join(text or "" for _, role, text in turns if role == "assistant")
        out[conv] = (len(turns), sha(said), len(learned), sha(learned))
    return out


def targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """The target of each source: share out, stop at the limit, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    goal, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-6 and open_:
        whole = sum(weight[s] for s in open_)
        for s in open_:
            goal[s] += left * weight[s] / whole
        left = sum(max(0.0, goal[s] - most * sizes[s]) for s in open_)
        for s in set(open_):
            if goal[s] >= most * sizes[s]:
                goal[s] = most * sizes[s]
                open_.discard(s)
    return goal


def spans(text: str | None) -> str:
    text, found = text or "", []
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern, group, least in ((0, assign, 2, 6), (1, "(AKIA[A-Z0-9]+)", 1, 20), (2, "([0-9a-f]+)", 1, 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))


def nearest(rows: dict[int, list | None], every=50, k=5, scale=256) -> set[tuple]:
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows.items()
             if v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def overlap(docs: dict, benchmark: list[tuple], size=10) -> dict:
    """doc_id: (n_words, n_hit, n_items, items_sha256, contaminated)."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = [(item, tuple(w[i:i + size])) for item, text in benchmark if (w := word.findall(lower(text)))
               for i in range(max(1, len(w) - size + 1))]
    out = {}
    for doc, text in docs.items():
        words, hit, items = word.findall(lower(text)), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items.add(str(item))
        out[doc] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    return out


def groups(docs: dict, size=5, percent=80) -> dict:
    """doc_id: (n_shingles, component_id)."""
    sets = {}
    for doc, text in docs.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    holders = {}
    for doc, own in sets.items():
        for shingle in own:
            holders.setdefault(shingle, []).append(doc)
    links = []
    for a, own in sets.items():
        links += [(a, b) for b in {b for s in own for b in holders[s]}
                  if 100 * len(own & sets[b]) >= percent * len(own | sets[b])]
    of, changed = {doc: doc for doc in docs}, True
    while changed:
        changed = False
        for a, b in links:
            if of[b] < of[a]:
                of[a], changed = of[b], True
    return {doc: (len(sets[doc]), of[doc]) for doc in docs}
