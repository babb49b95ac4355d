"""Brute-force versions of jobs whose result SQL cannot state simply."""

from __future__ import annotations

import unicodedata


def fold(name: str) -> str:
    return "".join(ch for ch in name.lower() if (unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd"))


def digits(text: str) -> str:
    return "".join(ch for ch in text if unicodedata.category(ch) == "Nd")


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i:] == b[i + 1 :]


def variant_clusters(names, min_length: int) -> dict[str, tuple[str, int]]:
    """name -> (cluster_name, cluster_size), comparing every pair of names."""
    names = sorted(set(n for n in names if n is not None))
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    folded = {n: fold(n) for n in names}
    for i, a in enumerate(names):
        fa = folded[a]
        for b in names[i + 1 :]:
            fb = folded[b]
            linked = fa == fb or (
                len(fa) >= min_length and len(fb) >= min_length and digits(fa) == digits(fb) and one_edit_apart(fa, fb)
            )
            if linked:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for n in names:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        head = min(group)
        for n in group:
            out[n] = (head, len(group))
    return out
