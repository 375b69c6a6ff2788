"""Expected results for every deterministic query, computed by brute force from the input tables."""

import hashlib
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, combinations, islice
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as parquet

from tests import model
from tests.model import (
    Baskets,
    TwoPhase,
    compute_entropy,
    grouped,
    items_of,
    once,
    format_itemset,
    words,
)


class InputData:
    """Parquet input tables from one directory, loaded as Python objects."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, name, *sort_columns):
        rows = [
            SimpleNamespace(**row)
            for row in parquet.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        return sorted(
            rows, key=lambda row: [getattr(row, column) for column in sort_columns]
        )

    def entries(self, name):
        return [row.entry for row in self.rows(name, "line_no")]

    def sets(self, name, key):
        return {
            getattr(row, key): frozenset(filter(None, row.members or []))
            for row in self.rows(name, key)
        }

    def kept(self, text):
        return once(
            word
            for word in words(text)
            if word in self.dictionary and word not in self.stopwords
        )

    def signature(self, basket, k=10):
        return "".join("01"[item in basket] for item in self.mined[:k])

    @cached_property
    def lines(self):
        return self.rows("basket_lines", "txn_id")

    @cached_property
    def features(self):
        return once(filter(None, self.entries("feature_lines")))

    @cached_property
    def baskets(self):
        return Baskets([items_of(row.line) for row in self.lines], self.features)

    @cached_property
    def numbered(self):
        return {
            row.txn_id: basket for row, basket in zip(self.lines, self.baskets.sets)
        }

    @cached_property
    def split_ids(self):
        return [row.split_id for row in self.lines]

    @cached_property
    def splits(self):
        return self.baskets.split(self.split_ids)

    @cached_property
    def steps(self):
        return self.baskets.greedy(12)

    @cached_property
    def mined(self):
        return [item for _, item, _ in self.steps[:10]]

    @cached_property
    def candidates(self):
        return self.sets("candidate_sets", "set_id")

    @cached_property
    def starts(self):
        return self.sets("start_sets", "start_id")

    @cached_property
    def dictionary(self):
        return set(self.entries("dictionary_lines"))

    @cached_property
    def stopwords(self):
        return set(self.entries("stopword_lines"))

    @cached_property
    def articles(self):
        return self.rows("articles", "shard", "doc_id")

    @cached_property
    def edits(self):
        return list(
            {row.edit_id: row for row in self.rows("page_edits", "edit_id")}.values()
        )

    @cached_property
    def pages(self):
        return [
            (row.shard, model.parse_page(row.page_xml))
            for row in self.rows("dump_pages", "shard", "page_no")
        ]

    @cached_property
    def dump_baskets(self):
        cleaned = [
            (shard, self.kept(text))
            for shard, page in self.pages
            if page
            for text in page[1]
        ]
        return [(shard, items) for shard, items in cleaned if items]

    @cached_property
    def dump_features(self):
        return once(item for _, items in self.dump_baskets for item in items)

    @cached_property
    def topics(self):
        labels = grouped(
            self.rows("basket_labels", "txn_id"),
            lambda row: row.txn_id,
            lambda row: row.topic,
        )
        distinct = {
            txn_id: set(topics) - {None}
            for txn_id, topics in labels.items()
            if txn_id in self.numbered
        }
        return {
            txn_id: min(topics)
            for txn_id, topics in distinct.items()
            if len(topics) == 1
        }

    @cached_property
    def word_counts(self):
        texts = [words(row.text) for row in self.articles]
        return Counter(word for text in texts for word in text), Counter(
            word for text in texts for word in set(text)
        )

    @cached_property
    def documents(self):
        docs = [
            (row.lang, once(words(row.text)))
            for row in self.rows("documents", "doc_id")
        ]
        counts = Counter(word for _, text in docs for word in text)
        vocabulary = set(sorted(counts, key=lambda word: (-counts[word], word))[:1000])
        vocabulary -= set(
            "a an and are as at be by for in is it of on that the this to was with".split()
        )
        docs = [(lang, text) for lang, text in docs if vocabulary.intersection(text)]
        languages, texts = zip(*docs)
        return (
            Baskets(texts, [word for word in counts if word in vocabulary]),
            languages,
        )


class ExpectedResults(InputData):
    """One method per query, returning its expected rows in no particular order."""

    def clean_dump_to_files(self):
        yield from (
            ("transactions", i, " ".join(items))
            for i, (_, items) in enumerate(self.dump_baskets)
        )
        yield from (("features", i, item) for i, item in enumerate(self.dump_features))

    def append_dump_files(self):
        existing = self.entries("feature_lines")
        for kind, old, new in [
            (
                "transactions",
                [row.line or "" for row in self.lines],
                [" ".join(row[1]) for row in self.dump_baskets],
            ),
            (
                "features",
                existing,
                [item for item in self.dump_features if item not in existing],
            ),
        ]:
            yield from (
                (kind, i, line, i >= len(old)) for i, line in enumerate(old + new)
            )

    def adopt_corpus_files(self):
        features = once([*self.features, *self.dump_features])
        combined = Baskets(
            [*self.baskets.sets, *(items for _, items in self.dump_baskets)], features
        )
        counts = (
            len(self.baskets),
            len(self.dump_baskets),
            len(self.features),
            len(features) - len(self.features),
        )
        return [(*step, *counts) for step in combined.greedy(10)]

    def salvage_dump_files(self):
        rows = [
            row
            for row in self.rows("dump_pages", "page_no")
            if row.page_xml is not None
        ]
        for shard, pages in grouped(
            rows, lambda row: row.shard, lambda row: row.page_xml + "\n"
        ).items():
            for piece_no, (is_intact, text) in enumerate(
                model.split_dump("".join(pages))
            ):
                yield shard, piece_no, is_intact, len(text), hashlib.md5(
                    text.encode()
                ).hexdigest()

    def append_dump_shards(self):
        for shard, pages in grouped(
            self.pages, lambda page: page[0], lambda page: page[1]
        ).items():
            prior_baskets = [
                items
                for basket_shard, items in self.dump_baskets
                if basket_shard < shard
            ]
            lines = [
                items
                for basket_shard, items in self.dump_baskets
                if basket_shard == shard
            ]
            known_items = {item for items in prior_baskets for item in items}
            new_items = once(
                item for items in lines for item in items if item not in known_items
            )
            sizes = (
                len(prior_baskets),
                len(known_items),
                len(lines),
                sum(map(len, lines)),
                len(new_items),
            )
            yield shard, pages.count(None), *sizes, new_items[-1] if new_items else None

    def read_dump_files(self):
        for shard, page in self.pages:
            for position, text in enumerate(page[1] if page else []):
                if trimmed := (text or "").strip(" \t\r\n"):
                    yield shard, page[0], position, trimmed

    def read_wiki_xml(self):
        for shard, rows in grouped(self.read_dump_files(), lambda row: row[0]).items():
            yield shard, len({row[1] for row in rows}), len(rows), sum(
                len(row[3]) for row in rows
            )

    def mine_dump_end_to_end(self):
        baskets = Baskets([items for _, items in self.dump_baskets], self.dump_features)
        return [
            (*step, len(baskets), len(baskets.features)) for step in baskets.greedy(10)
        ]

    def normalize_text(self):
        return [
            (row.doc_id, None if row.text is None else " ".join(words(row.text)))
            for row in self.articles
        ]

    def tokenize(self):
        return [(row.doc_id, words(row.text)) for row in self.articles]

    def distinct_items(self):
        return [(doc_id, once(items)) for doc_id, items in self.tokenize()]

    def keep_dictionary_words(self):
        return [
            (doc_id, [w for w in items if w in self.dictionary])
            for doc_id, items in self.tokenize()
        ]

    def drop_stopwords(self):
        return [
            (doc_id, [w for w in items if w not in self.stopwords])
            for doc_id, items in self.tokenize()
        ]

    def filter_min_items(self):
        return [
            (doc_id, items)
            for doc_id, items in self.distinct_items()
            if len(items) >= 3
        ]

    def filter_words(self):
        for doc_id, items in self.tokenize():
            known_words = [word for word in items if word in self.dictionary]
            yield doc_id, len(items), len(known_words), [
                word for word in known_words if word not in self.stopwords
            ]

    def union_shards(self):
        rows = [(1, row.doc_id, self.kept(row.text)) for row in self.articles]
        rows += [
            (2, row.edit_id, self.kept(row.text)) for row in self.rows("page_edits")
        ]
        return [row for row in rows if row[2]]

    def write_word_list(self):
        return list(
            enumerate(
                once(item for row in self.articles for item in self.kept(row.text))
            )
        )

    def read_word_list(self):
        lines = self.entries("feature_lines")
        return [
            (i, item, lines.index(item), self.baskets.frequency[item])
            for i, item in enumerate(self.features)
        ]

    def write_binary_matrix(self):
        columns = [item for _, item in self.write_word_list()]
        baskets = [set(items) for _, items, _ in self.clean_corpus()]
        return [
            (i, "".join("01"[word in basket] for word in columns))
            for i, basket in enumerate(baskets)
        ]

    def clean_corpus(self):
        ids = {item: i for i, item in self.write_word_list()}
        cleaned = [(row.doc_id, self.kept(row.text)) for row in self.articles]
        return [
            (doc_id, items, [ids[item] for item in items])
            for doc_id, items in cleaned
            if items
        ]

    def build_vocabulary(self):
        cleaned = [(row.doc_id, self.kept(row.text)) for row in self.articles]
        pairs = [
            (item, doc_id)
            for doc_id, items in cleaned
            if len(items) >= 3
            for item in items
        ]
        docs = grouped(pairs, lambda pair: pair[0], lambda pair: pair[1])
        return [
            (i, item, doc_ids[0], len(doc_ids))
            for i, (item, doc_ids) in enumerate(docs.items())
        ]

    def cleaning_funnel(self):
        shards = {row.doc_id: row.shard for row in self.articles}
        for shard, rows in grouped(
            self.filter_words(), lambda row: shards[row[0]]
        ).items():
            doc_metrics = [
                (
                    1,
                    n == 0,
                    bool(items),
                    n,
                    n - n_known,
                    n_known - len(items),
                    len(items) - len(set(items)),
                    len(set(items)),
                )
                for _, n, n_known, items in rows
            ]
            yield shard, *map(sum, zip(*doc_metrics))

    def word_list_usage(self):
        term_freq, doc_freq = self.word_counts
        for name, table in [
            ("dictionary", "dictionary_lines"),
            ("stopwords", "stopword_lines"),
        ]:
            for entry, n in Counter(filter(None, self.entries(table))).items():
                in_both = entry in self.dictionary and entry in self.stopwords
                yield name, entry, n, in_both, doc_freq[entry], term_freq[entry]

    def build_dictionary(self):
        term_freq, doc_freq = self.word_counts
        ranked = sorted(term_freq, key=lambda word: (-term_freq[word], word))[:10_000]
        return [
            (i, word, term_freq[word], doc_freq[word], word in self.dictionary)
            for i, word in enumerate(ranked, 1)
        ]

    def upsert_page_baskets(self):
        min_ts = datetime.min.replace(tzinfo=timezone.utc)
        versions = [
            (row.page_id, row.revised_at or min_ts, "article", row.doc_id, row.text)
            for row in self.articles
        ]
        versions += [
            (row.page_id, row.edited_at, "edit", row.edit_id, row.text)
            for row in self.edits
        ]
        for page_id, _, origin, version_id, text in map(
            max, grouped(versions, lambda row: row[0]).values()
        ):
            if items := self.kept(text):
                yield page_id, origin, version_id, items

    def read_transactions(self):
        return [
            (i, items_of(row.line), len(items_of(row.line)))
            for i, row in enumerate(self.lines)
        ]

    def write_transactions(self):
        lines = (
            " ".join(item for item in items_of(row.line) if item in self.baskets.index)
            for row in self.lines
        )
        return Counter(filter(None, lines)).items()

    def export_binary_matrix(self):
        for txn_id, row in zip(self.numbered, self.baskets.matrix):
            yield txn_id, len(row), int(row.sum()), hashlib.md5(
                (row + ord("0")).tobytes()
            ).hexdigest()

    def extend_vocabulary(self):
        items = once(
            self.features + [item for row in self.lines for item in items_of(row.line)]
        )
        return [(i, item, i >= len(self.features)) for i, item in enumerate(items)]

    def unknown_items(self):
        counts = Counter(
            (row.txn_id, item)
            for row in self.lines
            for item in (row.line or "").split(" ")
        )
        return [
            (txn_id, item, n)
            for (txn_id, item), n in counts.items()
            if item and item not in self.baskets.index
        ]

    def encode_feature_ids(self):
        for txn_id, basket in self.numbered.items():
            ids = sorted(
                self.baskets.index[item]
                for item in basket
                if item in self.baskets.index
            )
            yield txn_id, ids, len(basket) - len(ids)

    def weighted_baskets(self):
        features = frozenset(self.features)
        groups = grouped(self.numbered, lambda txn_id: self.numbered[txn_id] & features)
        return [
            (format_itemset(projection), len(projection), len(ids), min(ids))
            for projection, ids in groups.items()
        ]

    def dataset_profile(self):
        features = frozenset(self.features)
        for split_id, split in self.splits.items():
            projected = [basket & features for basket in split.sets]
            sizes = (
                len(projected),
                projected.count(frozenset()),
                sum(map(len, projected)),
                len(set().union(*projected)),
            )
            yield split_id, *sizes, len(self.baskets), len(features)

    def write_itemsets(self):
        return Counter(map(format_itemset, self.candidates.values())).items()

    def extend_candidates(self):
        extensions = Counter(
            s | {f}
            for s in set(self.candidates.values())
            for f in self.features
            if f not in s
        )
        return [
            (format_itemset(members), len(members), n)
            for members, n in extensions.items()
        ]

    def proper_subsets(self):
        for set_id, members in self.candidates.items():
            for size in range(1, len(members) if len(members) <= 13 else 0):
                yield from (
                    (set_id, format_itemset(subset), size)
                    for subset in combinations(members, size)
                )

    def project_baskets(self):
        for txn_id, basket in self.numbered.items():
            yield from (
                (txn_id, start_id, format_itemset(basket & members))
                for start_id, members in self.starts.items()
            )

    def projection_counts(self):
        for set_id, members in self.candidates.items():
            yield from (
                (set_id, format_itemset(projection), n)
                for projection, n in self.baskets.counts(members).items()
            )

    def contingency_tables(self):
        for start_id, members in self.starts.items():
            for projection, size, feature_counts in self.baskets.cells(members):
                for item, n in zip(self.features, feature_counts.tolist()):
                    if item not in members:
                        yield start_id, item, format_itemset(projection), n, size - n

    def extension_counts(self):
        return [row[:4] for row in self.contingency_tables() if row[3]]

    def merge_counts(self):
        for members in set(self.candidates.values()):
            tables = [split.counts(members) for split in self.splits.values()]
            for projection, n in self.baskets.counts(members).items():
                yield format_itemset(members), format_itemset(projection), n, sum(
                    projection in table for table in tables
                )

    def marginalize_counts(self):
        for start_id, members in self.starts.items():
            for set_id in [
                set_id
                for set_id, source in self.candidates.items()
                if members <= source
            ][:1]:
                merged_cells = Counter(
                    cell & members
                    for cell in self.baskets.counts(self.candidates[set_id])
                )
                for projection, n in self.baskets.counts(members).items():
                    yield start_id, format_itemset(projection), set_id, n, merged_cells[
                        projection
                    ]

    def joint_entropy(self):
        for set_id, members in self.candidates.items():
            counts = self.baskets.counts(members)
            yield set_id, len(members), len(counts), compute_entropy(counts.values())

    def member_contributions(self):
        for set_id, members in self.candidates.items():
            entropy = self.baskets.entropy(members)
            for item in members:
                yield set_id, item, self.baskets.own_entropy(
                    item
                ), entropy - self.baskets.entropy(members - {item})

    def split_divergence(self):
        for set_id, members in self.candidates.items():
            global_counts = self.baskets.counts(members)
            for split_id, split in self.splits.items():
                counts = split.counts(members)
                ratios = [
                    (n / len(split), global_counts[cell] / len(self.baskets))
                    for cell, n in counts.items()
                ]
                kl_divergence = sum(p * np.log(p / q) for p, q in ratios)
                yield split_id, set_id, len(split), compute_entropy(
                    counts.values()
                ), float(kl_divergence)

    def score_extensions(self):
        for start_id, members in self.starts.items():
            for item, entropy in self.baskets.extensions(members).items():
                yield start_id, self.baskets.index[item], item, entropy

    def best_extension(self):
        for set_id, members in self.candidates.items():
            for _, item, entropy in self.baskets.greedy(1, members):
                yield set_id, item, format_itemset(members | {item}), entropy

    def feature_entropy(self):
        baskets = self.baskets
        for rank, item in enumerate(baskets.strongest(None), 1):
            yield baskets.index[item], item, baskets.frequency[
                item
            ], baskets.own_entropy(item), rank

    def equivalent_features(self):
        columns = np.packbits(self.baskets.matrix, axis=0).T
        for items in grouped(
            self.features, lambda item: columns[self.baskets.index[item]].tobytes()
        ).values():
            if len(items) > 1 and self.baskets.frequency[items[0]]:
                yield from (
                    (item, items[0], len(items), self.baskets.frequency[item])
                    for item in items
                )

    def redundant_feature_pairs(self):
        return [
            (rank, *pair)
            for rank, pair in enumerate(
                islice(self.baskets.pairs(self.features), 100), 1
            )
        ]

    def feature_dependency_tree(self):
        roots = {node: node for node in self.baskets.strongest(50)}
        for a, b, n_both, mutual_information in self.baskets.pairs(list(roots)):
            if roots[a] != roots[b]:
                roots = {
                    node: roots[a] if root == roots[b] else root
                    for node, root in roots.items()
                }
                yield a, b, n_both, mutual_information

    def mine_greedy(self):
        return [
            (step, item, format_itemset(self.mined[:step]), entropy)
            for step, item, entropy in self.steps[:10]
        ]

    def mine_greedy_resume(self):
        return [(*step, 1 if step[0] <= 5 else 2) for step in self.steps]

    def request_outcomes(self):
        for row in self.rows("mining_requests"):
            algorithm = _parse_int_or_zero(row.algorithm)
            k = _parse_int_or_zero(row.k)
            known_files = (row.data_file, row.feature_file) == (
                "baskets.txt",
                "features.txt",
            )
            if not (
                algorithm in (1, 2) and known_files and 1 <= k < len(self.features)
            ):
                yield row.request_id, "rejected", None, None
                continue
            members = (
                self.baskets.picks(k)
                if algorithm == 1
                else TwoPhase(self.baskets, self.split_ids, k).winner()[0]
            )
            yield row.request_id, "done", format_itemset(members), self.baskets.entropy(
                members
            )

    def mine_from_start_sets(self):
        return [
            (start_id, *step)
            for start_id, start in self.starts.items()
            for step in self.baskets.greedy(5, start)
        ]

    def mine_until_gain_fades(self):
        members, prev_entropy = [], 0
        for item, entropy in islice(
            self.baskets.greedy_steps(), len(self.features) - 1
        ):
            if entropy - prev_entropy < 0.05:
                return
            members, prev_entropy = [*members, item], entropy
            yield len(members), item, entropy, len(self.baskets.counts(members))

    def mine_disjoint_itemsets(self):
        excluded = set()
        for search_no in (1, 2, 3):
            steps = self.baskets.greedy(5, barred=excluded)
            excluded |= {item for _, item, _ in steps}
            yield from ((search_no, *step) for step in steps)

    def mine_beam(self):
        return model.beam_search(self.baskets, 5, 5)

    def refine_by_swaps(self):
        return model.swap_search(self.baskets, 10)

    def mine_backward(self):
        return model.backward_elimination(self.baskets, 10, 20)

    def mine_optimal(self):
        for k, _, greedy in self.steps[:3]:
            # Prune features that cannot be in a set beating the greedy result: each other member adds at most log(2).
            eligible = [
                f
                for f in self.features
                if self.baskets.own_entropy(f) + (k - 1) * np.log(2) >= greedy - 1e-6
            ]
            scores = [
                (-round(self.baskets.entropy(s), 9), format_itemset(s))
                for s in combinations(eligible, k)
            ]
            yield k, min(scores)[1], -min(scores)[0], greedy

    def holdout_entropy(self):
        for fold in range(5):
            parts = self.baskets.split([txn_id % 5 == fold for txn_id in self.numbered])
            steps = parts[False].greedy(10) if len(parts) == 2 else []
            for step, item, entropy in steps:
                yield fold, step, item, entropy, parts[True].entropy(
                    row[1] for row in steps[:step]
                )

    def mine_sliding_months(self):
        months = {
            i: row.made_at.year * 12 + row.made_at.month - 1
            for i, row in enumerate(self.lines)
            if row.made_at
        }
        for end_month in set(months.values()):
            window = self.baskets.subset(
                i for i, month in months.items() if end_month - 2 <= month <= end_month
            )
            yield from (
                (f"{end_month // 12}-{end_month % 12 + 1:02}", *step, len(window))
                for step in window.greedy(5)
            )

    def mine_two_phase(self):
        search = TwoPhase(self.baskets, self.split_ids, 10)
        return [(*_format_best_candidate(search), len(search.proposers))]

    def mine_two_phase_full(self):
        search = TwoPhase(self.baskets, self.split_ids, 10)
        return [
            (
                *_format_best_candidate(search, None),
                sum(search.phase(candidate) == 2 for candidate in search.proposers),
            )
        ]

    def mine_two_phase_file_blocks(self, k=10, block_bytes=32 * 2**20):
        *offsets, total = accumulate(
            (len((row.line or "").encode()) + 1 for row in self.lines), initial=0
        )
        block_bytes = min(block_bytes, total // 2 + 1)
        search = TwoPhase(
            self.baskets, [offset // block_bytes for offset in offsets], k
        )
        return [
            (
                *_format_best_candidate(search),
                len(search.proposers),
                len(search.splits),
                len(self.baskets),
            )
        ]

    def mine_two_phase_by_sender(self):
        feed = self.rows("basket_feed", "txn_id")
        baskets = Baskets([items_of(row.line) for row in feed], self.features)
        search = TwoPhase(baskets, [row.split_id for row in feed], 10)
        return [(*_format_best_candidate(search), len(search.proposers))]

    def report_mining_runs(self):
        totals = (len(self.baskets), len(self.features))
        search = TwoPhase(self.baskets, self.split_ids, 10)
        for stage, size in [(f"step_{size}", size) for size in range(1, 11)] + [
            ("final", 10)
        ]:
            yield "greedy", stage, format_itemset(self.mined[:size]), self.steps[
                size - 1
            ][2], None, *totals
        prefixes = set(search.prefixes.values())
        scores = {
            prefix | {f}: score
            for prefix in prefixes
            for f, score in self.baskets.extensions(prefix).items()
        }
        phases = grouped(search.proposers, search.phase)
        for run, ratio, recounted in [
            ("shortlist", 2, search.shortlist()),
            ("full", None, phases.get(2, [])),
        ]:
            for stage, sets in [("phase_1", phases.get(1, [])), ("phase_2", recounted)]:
                best = min(
                    sets,
                    key=lambda members: (-scores[members], format_itemset(members)),
                    default=None,
                )
                yield run, stage, best and format_itemset(best), scores.get(best), len(
                    sets
                ), *totals
            yield run, "final", *_format_best_candidate(search, ratio)[
                :2
            ], None, *totals

    def mine_two_phase_halves(self):
        return [
            _format_best_candidate(
                TwoPhase(self.baskets, [txn_id % 2 for txn_id in self.numbered], 5)
            )
        ]

    def mine_per_split(self):
        return [
            (split_id, *step, len(split))
            for split_id, split in self.splits.items()
            for step in split.greedy(10)
        ]

    def split_candidate_counts(self):
        for split_id, split in self.splits.items():
            prefix = frozenset(split.picks(2))
            for projection, size, feature_counts in split.cells(prefix):
                for item, n in zip(self.features, feature_counts.tolist()):
                    cells = (
                        [(projection | {item}, n), (projection, size - n)]
                        if item not in prefix
                        else []
                    )
                    yield from (
                        (
                            split_id,
                            format_itemset(prefix | {item}),
                            format_itemset(cell),
                            c,
                        )
                        for cell, c in cells
                        if c
                    )

    def partial_entropy(self):
        search = TwoPhase(self.baskets, self.split_ids, 3)
        for members, splits in search.proposers.items():
            is_complete = search.phase(members) == 1
            yield format_itemset(members), len(splits), search.covered(
                members
            ), is_complete, search.partial[members]

    def shortlist_candidates(self):
        search = TwoPhase(self.baskets, self.split_ids, 5)
        for rank, members in enumerate(search.shortlist(), 1):
            yield rank, format_itemset(members), search.covered(
                members
            ), search.partial[members], self.baskets.entropy(members)

    def best_itemset(self):
        return [
            (k, *_format_best_candidate(TwoPhase(self.baskets, self.split_ids, k)))
            for k in range(1, 5)
        ]

    def entropy_bounds(self):
        bounds = []
        for prefix in {frozenset(split.picks(2)) for split in self.splits.values()}:
            low = self.baskets.entropy(prefix)
            bounds += [
                (prefix | {f}, low, low + self.baskets.own_entropy(f))
                for f in self.features
                if f not in prefix
            ]
        for members, rows in grouped(bounds, lambda row: row[0]).items():
            yield format_itemset(members), max(row[1] for row in rows), min(
                row[2] for row in rows
            )

    def compare_miners(self):
        for k, _, greedy in self.steps[:10]:
            members, entropy, _ = TwoPhase(self.baskets, self.split_ids, k).winner()
            yield k, format_itemset(self.mined[:k]), greedy, format_itemset(
                members
            ), entropy, len(members.intersection(self.mined[:k]))

    def mine_growing_corpus(self):
        cleaned = [(row.shard, self.kept(row.text)) for row in self.articles]
        for last_shard in {shard for shard, _ in cleaned}:
            corpus = [
                items for shard, items in cleaned if items and shard <= last_shard
            ]
            features = once(item for items in corpus for item in items)
            if len(features) > 10:
                yield from (
                    (last_shard, *step, len(corpus), len(features))
                    for step in Baskets(corpus, features).greedy(10)
                )

    def mine_documents(self):
        return self.documents[0].greedy(5)

    def mine_documents_by_language(self):
        return [_format_best_candidate(TwoPhase(*self.documents, 3))]

    def mine_order_brands(self):
        brands = {row.p_partkey: row.p_brand for row in self.rows("part")}
        orders = grouped(
            self.rows("lineitem"),
            lambda row: row.l_orderkey,
            lambda row: brands.get(row.l_partkey),
        )
        baskets = Baskets(orders.values(), sorted(set(filter(None, brands.values()))))
        return [(*step, len(baskets)) for step in baskets.greedy(10)]

    def mine_customer_parts(self):
        buyers = {row.o_orderkey: row.o_custkey for row in self.rows("orders")}
        purchases = grouped(
            self.rows("lineitem"),
            lambda row: buyers.get(row.l_orderkey),
            lambda row: row.l_partkey,
        )
        parts = sorted(row.p_partkey for row in self.rows("part"))
        for segment, customers in grouped(
            self.rows("customer"), lambda row: row.c_mktsegment
        ).items():
            baskets = [purchases.get(customer.c_custkey, []) for customer in customers]
            if segment is not None:
                yield from (
                    (segment, *step, len(baskets))
                    for step in Baskets(baskets, parts).greedy(5)
                )

    def group_by_itemset(self):
        signatures = {
            txn_id: self.signature(basket) for txn_id, basket in self.numbered.items()
        }
        sizes = Counter(signatures.values())
        return [
            (txn_id, signature, sizes[signature])
            for txn_id, signature in signatures.items()
        ]

    def project_onto(self):
        return [
            (txn_id, sorted(basket.intersection(self.mined[:5])))
            for txn_id, basket in self.numbered.items()
        ]

    def encode_binary(self):
        return [
            (txn_id, list(map(int, self.signature(basket, 5))))
            for txn_id, basket in self.numbered.items()
        ]

    def remaining_features(self):
        return [
            (i, item)
            for i, item in enumerate(self.features)
            if item not in self.mined[:5]
        ]

    def subset_entropies(self):
        table = self.baskets.counts(self.mined).items()
        for size in range(1, 10):
            scores = {}
            for subset in map(frozenset, combinations(self.mined, size)):
                merged = grouped(
                    table,
                    lambda cell, subset=subset: cell[0] & subset,
                    lambda cell: cell[1],
                )
                scores[format_itemset(subset)] = round(
                    compute_entropy(map(sum, merged.values())), 9
                )
            best = min((-entropy, subset) for subset, entropy in scores.items())[1]
            yield from (
                (subset, size, entropy, subset == best)
                for subset, entropy in scores.items()
            )

    def describe_cells(self):
        for projection, size, counts in self.baskets.cells(self.mined[:5]):
            others = [
                (item, n)
                for item, n in zip(self.features, counts.tolist())
                if n and item not in projection
            ]
            excess = {
                item: n
                - Fraction(size * self.baskets.frequency[item], len(self.baskets))
                for item, n in others
            }
            for rank, item in enumerate(
                sorted(excess, key=excess.get, reverse=True)[:5], 1
            ):
                yield self.signature(projection, 5), rank, item, size, dict(others)[
                    item
                ], float(excess[item])

    def compare_feature_selections(self):
        row_index = {txn_id: i for i, txn_id in enumerate(self.numbered)}
        train = grouped(
            [txn_id for txn_id in self.topics if txn_id % 5],
            self.topics.get,
            row_index.get,
        )
        test = [txn_id for txn_id in self.topics if txn_id % 5 == 0]
        frequent = sorted(
            self.features, key=lambda item: -self.baskets.frequency[item]
        )[:10]
        for name, items in [
            ("mined", self.mined),
            ("frequent", frequent),
            ("all", self.features),
        ]:
            matrix = self.baskets.matrix[
                :, [self.baskets.index[item] for item in items]
            ]
            x_test, scores = (
                matrix[[row_index[txn_id] for txn_id in test]].astype(float),
                [],
            )
            for topic in sorted(train):
                p = (matrix[train[topic]].sum(axis=0) + 1) / (len(train[topic]) + 2)
                scores.append(
                    (
                        np.log(len(train[topic]))
                        + x_test @ np.log(p)
                        + (1 - x_test) @ np.log(1 - p)
                    ).round(6)
                )
            predicted = [sorted(train)[best] for best in np.argmax(scores, axis=0)]
            yield name, len(items), len(test), sum(
                self.topics[t] == topic for t, topic in zip(test, predicted)
            )

    def mine_for_labels(self):
        baskets = Baskets(
            [self.numbered[txn_id] for txn_id in self.topics], self.features
        )
        return model.select_for_labels(baskets, list(self.topics.values()), 10)

    def stream_clean_edits(self):
        cleaned = [
            (row.edit_id, row.page_id, row.edited_at, self.kept(row.text))
            for row in self.edits
        ]
        return [row for row in cleaned if row[3]]

    def stream_live_word_entropy(self):
        versions = grouped(
            self.edits,
            lambda row: row.page_id,
            lambda row: (row.edited_at, row.edit_id, row.text),
        )
        latest = [
            items
            for items in (self.kept(max(page)[2]) for page in versions.values())
            if items
        ]
        counts = Counter(item for items in latest for item in items)
        return [
            (item, n, len(latest), compute_entropy([n, len(latest) - n]))
            for item, n in counts.items()
        ]

    def stream_projection_counts(self):
        for set_id, members in self.candidates.items():
            rows = [
                (basket & members, row.made_at)
                for basket, row in zip(self.baskets.sets, self.lines)
            ]
            for projection, timestamps in grouped(
                rows, lambda row: row[0], lambda row: row[1]
            ).items():
                yield set_id, format_itemset(projection), len(timestamps), max(
                    filter(None, timestamps), default=None
                )

    def stream_weekly_entropy(self):
        weeks = [
            row.made_at and row.made_at.date() - timedelta(row.made_at.weekday())
            for row in self.lines
        ]
        for week, baskets in self.baskets.split(weeks).items():
            for set_id, members in self.candidates.items() if week else []:
                yield week, set_id, len(baskets), baskets.entropy(members)

    def stream_best_extensions(self):
        for start_id, members in self.starts.items():
            best = sorted(
                self.baskets.extensions(members).items(),
                key=lambda extension: -extension[1],
            )[:10]
            yield from (
                (start_id, rank, *extension) for rank, extension in enumerate(best, 1)
            )

    def stream_refresh_itemset(self):
        baskets = Baskets(
            [items for _, items in self.dump_baskets], sorted(self.dump_features)
        )
        return [(*step, len(baskets)) for step in baskets.greedy(5)]


def _parse_int_or_zero(text):
    return int(text) if re.fullmatch("[+-]?[0-9]+", text or "") else 0


def _format_best_candidate(search, ratio=2):
    members, entropy, phase = search.winner(ratio)
    return format_itemset(members), entropy, phase
