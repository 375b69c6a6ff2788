"""Brute-force reference implementation of cleaning and mining that shares no code or optimizations with the library."""

import math
import re
import string
import xml.etree.ElementTree as ElementTree
from collections import Counter, defaultdict
from functools import cached_property

import numpy as np

WHITESPACE = "\t\n\x0b\x0c\r "
ALLOWED_CHARS = frozenset(string.ascii_letters + string.digits + WHITESPACE)


def words(text):
    normalized = (
        "".join(char for char in text or "" if char in ALLOWED_CHARS)
        .strip(WHITESPACE)
        .lower()
    )
    return [word for word in normalized.replace("\n", " ").split(" ") if word]


def once(items):
    return list(dict.fromkeys(items))


def items_of(line):
    return once(item for item in (line or "").split(" ") if item)


def format_itemset(members):
    return " ".join(sorted(members))


def parse_page(xml):
    """Return the page ID and each revision's text (None if missing), or None if the page is malformed."""
    try:
        page = ElementTree.fromstring(xml)
    except (ElementTree.ParseError, TypeError):
        return None
    return int(page.findtext("id")), [
        revision.findtext("text") for revision in page.findall("revision")
    ]


def split_dump(body):
    """Split the content of a dump's root element into (is_well_formed_page, text) fragments."""
    starts = [
        tag.start()
        for tag in re.finditer(r"<page(\s+\w+=('[^'<]*'|\"[^\"<]*\"))*\s*/?>", body)
    ]
    fragments, offset = [], 0
    for start, limit in zip(starts, [*starts[1:], len(body)]):
        ends = (
            start + tag.end()
            for tag in re.finditer(r"</page\s*>|/>", body[start:limit])
        )
        if end := next((end for end in ends if is_well_formed(body[start:end])), None):
            fragments += [
                (False, body[offset:start].strip(" \t\r\n")),
                (True, body[start:end]),
            ]
            offset = end
    return [
        fragment
        for fragment in [*fragments, (False, body[offset:].strip(" \t\r\n"))]
        if fragment[1]
    ]


def is_well_formed(xml):
    try:
        ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return False
    return True


def grouped(rows, key, value=lambda row: row):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(value(row))
    return dict(groups)


def compute_entropy(counts, total=None):
    counts = [n for n in counts if n]
    total = total or sum(counts)
    return abs(math.fsum(n / total * math.log(n / total) for n in counts))


class Baskets:
    """In-memory baskets stored as sets of items, with an ordered feature list."""

    def __init__(self, baskets, features):
        self.sets = [frozenset(basket) for basket in baskets]
        self.features = list(features)
        self.index = {feature: i for i, feature in enumerate(self.features)}

    def __len__(self):
        return len(self.sets)

    @cached_property
    def matrix(self):
        matrix = np.zeros((len(self), len(self.features)), np.uint8)
        for row, basket in enumerate(self.sets):
            matrix[row, [self.index[item] for item in basket if item in self.index]] = 1
        return matrix

    @cached_property
    def frequency(self):
        return Counter(item for basket in self.sets for item in basket)

    def subset(self, rows):
        return Baskets([self.sets[row] for row in rows], self.features)

    def split(self, labels):
        return {
            label: self.subset(rows)
            for label, rows in grouped(range(len(self)), labels.__getitem__).items()
        }

    def counts(self, members):
        members = frozenset(members)
        return Counter(basket & members for basket in self.sets)

    def entropy(self, members):
        return compute_entropy(self.counts(members).values())

    def own_entropy(self, item):
        return compute_entropy([self.frequency[item], len(self) - self.frequency[item]])

    def strongest(self, count):
        return sorted(
            self.features, key=lambda feature: -round(self.own_entropy(feature), 9)
        )[:count]

    def cells(self, members):
        """Yield each distinct projection onto `members` with its basket count and per-feature counts."""
        members = frozenset(members)
        for projection, rows in grouped(
            range(len(self)), lambda row: self.sets[row] & members
        ).items():
            yield projection, len(rows), self.matrix[rows].sum(axis=0, dtype=np.int64)

    def extensions(self, members, total=None, decimals=9):
        """Return the joint entropy of `members` extended by each remaining feature, in feature order."""
        probs = np.arange(len(self) + 1) / (total or len(self))
        terms = -probs * np.log(np.where(probs > 0, probs, 1))
        scores = np.zeros(len(self.features))
        for _, size, feature_counts in self.cells(members):
            scores += terms[feature_counts] + terms[size - feature_counts]
        return {
            f: round(float(score), decimals)
            for f, score in zip(self.features, scores)
            if f not in members
        }

    def greedy_steps(self, initial_members=(), barred=()):
        members = list(initial_members)
        while candidates := {
            f: score for f, score in self.extensions(members).items() if f not in barred
        }:
            members.append(max(candidates, key=candidates.get))
            yield members[-1], candidates[members[-1]]

    def greedy(self, k, initial_members=(), barred=()):
        """Return (step, item, entropy) rows for up to k steps of greedy forward selection."""
        return [
            (step, *selection)
            for step, selection in zip(
                range(1, k + 1), self.greedy_steps(initial_members, barred)
            )
        ]

    def picks(self, k):
        return [item for _, item, _ in self.greedy(k)]

    def pairs(self, features):
        """Yield (earlier_feature, later_feature, n_both, mutual_info) for each pair, by descending mutual information."""
        ids = np.array(sorted(self.index[feature] for feature in features))
        columns = self.matrix[:, ids].astype(np.float32)
        gram = (columns.T @ columns).astype(np.int64)
        a, b = np.triu_indices(len(ids), 1)
        n_both = gram[a, b]
        n_a = gram[a, a]
        n_b = gram[b, b]
        total = len(self)
        probs = np.arange(total + 1) / total
        terms = -probs * np.log(np.where(probs > 0, probs, 1))
        joint_entropy = (
            terms[n_both]
            + terms[n_a - n_both]
            + terms[n_b - n_both]
            + terms[total - n_a - n_b + n_both]
        )
        mutual_info = np.abs(
            (
                terms[n_a]
                + terms[total - n_a]
                + terms[n_b]
                + terms[total - n_b]
                - joint_entropy
            ).round(9)
        )
        for i in np.argsort(-mutual_info, kind="stable"):
            yield self.features[ids[a[i]]], self.features[ids[b[i]]], int(
                n_both[i]
            ), float(mutual_info[i])


class TwoPhase:
    """Reference two-phase miner that generates size-k candidates per split and selects the best one."""

    def __init__(self, baskets, labels, k):
        self.baskets, self.k = baskets, k
        self.splits = baskets.split(labels)
        self.prefixes = {
            label: frozenset(split.picks(k - 1)) for label, split in self.splits.items()
        }
        self.proposers = defaultdict(list)
        self.partial = {}
        for label, prefix in self.prefixes.items():
            for feature, score in (
                self.splits[label].extensions(prefix, len(baskets)).items()
            ):
                self.proposers[prefix | {feature}].append(label)
                self.partial[prefix | {feature}] = score
        for labels, candidates in grouped(
            self.proposers, lambda c: tuple(self.proposers[c])
        ).items():
            if len(labels) > 1:
                pooled = Baskets(
                    [basket for label in labels for basket in self.splits[label].sets],
                    baskets.features,
                )
                prefix = self.prefixes[labels[0]]
                scores = pooled.extensions(prefix, len(baskets))
                self.partial.update(
                    {
                        candidate: scores[min(candidate - prefix)]
                        for candidate in candidates
                    }
                )

    def covered(self, candidate):
        return sum(len(self.splits[label]) for label in self.proposers[candidate])

    def phase(self, candidate):
        return 1 if len(self.proposers[candidate]) == len(self.splits) else 2

    def shortlist(self, ratio=2):
        incomplete = [
            candidate for candidate in self.proposers if self.phase(candidate) == 2
        ]
        return sorted(incomplete, key=lambda c: (-self.partial[c], format_itemset(c)))[
            : ratio * self.k
        ]

    def winner(self, ratio=2):
        """Return the best itemset, its entropy and its phase. If `ratio` is None, rescore all candidates on the full data."""
        scores = {
            candidate: self.partial[candidate]
            for candidate in self.proposers
            if self.phase(candidate) == 1
        }
        if ratio is None:
            for prefix in set(self.prefixes.values()):
                scores.update(
                    {
                        prefix | {f}: score
                        for f, score in self.baskets.extensions(prefix).items()
                    }
                )
        else:
            scores.update(
                {
                    candidate: round(self.baskets.entropy(candidate), 9)
                    for candidate in self.shortlist(ratio)
                }
            )
        best = min(
            scores, key=lambda c: (-scores[c], -self.phase(c), format_itemset(c))
        )
        return best, scores[best], self.phase(best)


def beam_search(baskets, k, beam_width):
    beam, rows = [frozenset()], []
    for step in range(1, k + 1):
        scores = {
            parent | {f}: score
            for parent in beam
            for f, score in baskets.extensions(parent).items()
        }
        beam = sorted(
            scores, key=lambda members: (-scores[members], format_itemset(members))
        )[:beam_width]
        rows += [
            (step, rank, format_itemset(members), scores[members])
            for rank, members in enumerate(beam, 1)
        ]
    return rows


def swap_search(baskets, k):
    members = set(baskets.picks(k))
    rows = [
        (0, None, None, format_itemset(members), round(baskets.entropy(members), 9))
    ]
    while True:
        candidate_swaps = [
            (-score, baskets.index[added], baskets.index[removed], added, removed)
            for removed in members
            for added, score in baskets.extensions(members - {removed}).items()
            if added != removed
        ]
        score, _, _, added, removed = min(candidate_swaps)
        if -score <= rows[-1][-1]:
            return rows
        members = members - {removed} | {added}
        rows.append((len(rows), removed, added, format_itemset(members), -score))


def backward_elimination(baskets, k, n_initial):
    members = set(baskets.strongest(n_initial))
    rows = []
    while len(members) > k:
        score, _, removed = max(
            (round(baskets.entropy(members - {f}), 9), baskets.index[f], f)
            for f in members
        )
        members.remove(removed)
        rows.append((len(rows) + 1, removed, format_itemset(members), score))
    return rows


def select_for_labels(baskets, labels, k):
    label_items = {("label", label) for label in labels}
    labelled_baskets = Baskets(
        [basket | {("label", label)} for basket, label in zip(baskets.sets, labels)],
        baskets.features,
    )
    members, rows = set(), []
    for step in range(1, k + 1):
        joint_entropy, feature_entropy = labelled_baskets.extensions(
            members | label_items, decimals=15
        ), baskets.extensions(members, decimals=15)
        conditional_entropy = {
            feature: round(joint_entropy[feature] - feature_entropy[feature], 9)
            for feature in feature_entropy
        }
        best = min(conditional_entropy, key=conditional_entropy.get)
        members.add(best)
        rows.append((step, best, conditional_entropy[best]))
    return rows
