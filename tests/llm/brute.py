"""Plain, slow versions of operators, to compare the distributed ones with."""

import re
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_runs(words):
    """All runs (start, length, period) of at least 24 words and three smallest periods."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(24, 3 * period) and not any(
                    all(words[i] == words[i + short] for i in range(start, start + length - short))
                    for short in range(1, period)):
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words, runs):
    """The words outside all runs and within the first period of each."""
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def trie_nodes(conversations):
    """Node values by (smallest member, depth), and the members that end there, of {id: turns}."""
    members, children = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        found[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node],
            saved[node], sorted(i for i in members[node] if len(conversations[i]) == len(node)))
    return found
