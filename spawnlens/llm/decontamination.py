"""Finding test items in training text.

The test items form an inverted BM25 index in blocks. Every passage of every document queries it: the posting lists of its
telling words bound what each block can reach, blocks whose bound stays under the threshold are skipped, all items above it
are retrieved, and a retrieved item counts as leaked if the passage holds its question, and its answer where it has one.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spawnlens.llm.tables import map_text

SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
SHINGLE = 5
#: A word that a passage repeats says little more about a test item than one that it has once.
K1 = 0.2
BLOCK = 2
#: A word is telling if at most one in so many items has it, or if an item would lack telling words without it.
TELLING = 50
#: Words of the items in one index, which takes a few dozen bytes for each.
WORDS_PER_INDEX = 2_000_000


def words(text: str | None) -> list[bytes]:
    """Lower-cased words in UTF-8, without ASCII punctuation."""
    return (text or "").lower().encode().translate(SPACED).split()


def shingles(tokens: list[bytes]) -> set[tuple[bytes, ...]]:
    """Distinct runs of five words; a shorter text is one run."""
    return {tuple(tokens[i : i + SHINGLE]) for i in range(max(1, len(tokens) - SHINGLE + 1))} if tokens else set()


@dataclass
class ItemIndex:
    """BM25 posting lists of the test items' words, in blocks of items. Passages are equally long, so lengths don't count.

    A telling word's posting list names the blocks that have it. What a block's other words can add at most is known.
    """

    ids: list
    questions: list[bytes]
    answers: list[bytes]
    terms: dict[bytes, int]
    idf: np.ndarray
    item_terms: list[np.ndarray]
    thresholds: np.ndarray
    starts: np.ndarray  # where each word's posting list begins, and the end of the last; other than telling words have none
    blocks: np.ndarray
    allowance: np.ndarray  # per block, what common words can add at most
    needed: np.ndarray  # per block, the lowest threshold
    stride: int

    @classmethod
    def of(cls, items: list[tuple[object, str, str | None]], share: float, known: Counter, total: int) -> ItemIndex:
        """Index some of `total` items; `known` tells in how many of all items each word is, so scores don't depend on the others here."""
        tokens = [words(question) for _, question, _ in items]
        order = sorted(range(len(items)), key=lambda i: (len(tokens[i]), i))  # alike in length, so alike in threshold
        items, tokens = [items[i] for i in order], [tokens[i] for i in order]
        terms = {word: i for i, word in enumerate(dict.fromkeys(word for own in tokens for word in own))}
        df = np.array([known[word] for word in terms])
        idf = np.log1p((total - df + 0.5) / (df + 0.5))
        telling = df <= max(2, total // TELLING)
        item_terms = [np.unique([terms[word] for word in own]) for own in tokens]
        thresholds = np.array([share * idf[own].sum() for own in item_terms])
        needed = np.minimum.reduceat(thresholds, np.arange(0, len(items), BLOCK))
        # No item may reach its threshold by common words alone, as passages without a telling word aren't scored.
        for item, own in enumerate(item_terms):
            common = own[~telling[own]]
            common = common[np.lexsort((common, idf[common]))]
            reach = (K1 + 1) * np.cumsum(idf[common])
            telling[common[np.searchsorted(reach, needed[item // BLOCK]) :]] = True
        places = np.unique(np.array([(term, item // BLOCK) for item, own in enumerate(item_terms) for term in own[telling[own]].tolist()], np.int64).reshape(-1, 2), axis=0)
        rest = np.array([(K1 + 1) * idf[own[~telling[own]]].sum() for own in item_terms])
        answers = [b" ".join(words(answer)) for _, _, answer in items]
        return cls([i for i, _, _ in items], [b" ".join(own) for own in tokens], answers, terms, idf, item_terms, thresholds,
                   np.searchsorted(places[:, 0], np.arange(len(terms) + 1)), places[:, 1], np.maximum.reduceat(rest, np.arange(0, len(items), BLOCK)), needed,
                   max(64, *(len(own) + len(a.split()) for own, a in zip(tokens, answers))))

    def within_reach(self, at: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passages and blocks of which an item may reach its threshold, by the posting lists of the passages' telling words.

        A passage is two neighbouring strides, so every run of up to `stride` words, such as a question and its answer, lies
        whole in one. `at` has the words' numbers, -1 for words that no item has.
        """
        places = np.flatnonzero(at >= 0)
        lengths = self.starts[at[places] + 1] - self.starts[at[places]]
        places, lengths = places[lengths > 0], lengths[lengths > 0]
        if not len(places):
            return
        own = at[places]
        entries = np.repeat(self.starts[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        n = len(self.needed)
        keys, inverse = np.unique(np.repeat(places // self.stride, lengths) * n + self.blocks[entries], return_inverse=True)
        bounds = np.bincount(inverse, np.repeat(self.idf[own], lengths))  # n times a word weigh at most n times its weight
        keys, inverse = np.unique(np.r_[keys, keys + n], return_inverse=True)
        bounds = np.bincount(inverse, np.r_[bounds, bounds])
        reach = keys[bounds + self.allowance[keys % n] >= self.needed[keys % n] - 1e-9]
        yield from zip((reach // n).tolist(), (reach % n).tolist())

    def leaks(self, tokens: list[bytes], overlap: float) -> dict[int, tuple[float, float, int]]:
        """Items that a passage of the text holds: the score, overlap and first word of the best passage that holds it.

        Every passage in which an item reaches its threshold is verified, as one with a better score may hold only its words.
        """
        at = np.fromiter(map(self.terms.get, tokens, repeat(-1)), np.int64, len(tokens))
        found: dict[int, tuple[float, float, int]] = {}
        gain, held, last, runs = np.zeros(len(self.terms)), np.empty(0, np.int64), None, None
        for passage, block in self.within_reach(at):
            start = max(0, (passage - 1) * self.stride)
            if passage != last:
                gain[held] = 0
                own = at[start : (passage + 1) * self.stride]
                held, n = np.unique(own[own >= 0], return_counts=True)
                gain[held], last, runs = self.idf[held] * n * (K1 + 1) / (n + K1), passage, None
            for item in range(block * BLOCK, min((block + 1) * BLOCK, len(self.ids))):
                score = float(gain[self.item_terms[item]].sum())
                if score < self.thresholds[item] or score <= found.get(item, (0.0,))[0]:
                    continue
                text = tokens[start : (passage + 1) * self.stride]
                runs = shingles(text) if runs is None else runs
                if (share := self.overlap(item, text, runs)) >= overlap:
                    found[item] = (score, share, start)
        return found

    def overlap(self, item: int, passage: list[bytes], runs: set[tuple[bytes, ...]]) -> float:
        """Share of the question's word runs among the passage's; 0 if the item's answer isn't there."""
        if self.answers[item] and b" %b " % self.answers[item] not in b" %b " % b" ".join(passage):
            return 0.0
        own = shingles(self.questions[item].split(b" "))
        return len(own & runs) / len(own)


def find_leaks(docs: DataFrame, items: DataFrame, overlap: float = 0.8, share: float = 0.65) -> DataFrame:
    """One row per document and test item that it holds: doc_id, item_id, score, overlap, first_word.

    `items` has item_id, question and, where known, answer. Items without words are left out. Retrieval takes every item
    whose BM25 score reaches `share` of the score that it gives itself; `overlap` is the least share of the question's
    five-word runs that the passage must hold. Documents without a leak, null and empty ones included, give no row. A
    repeated document gives its rows again; of an item_id with several texts each is looked for; other columns are
    ignored. The items' index goes to every task, and the corpus is read once. Only items of more than WORDS_PER_INDEX
    words in all need further indexes and reads, with the same scores.
    """
    kinds = [items.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()]
    columns = ["item_id", "question", *(["answer"] if "answer" in items.columns else [])]
    rows = items.select(*columns).distinct().toLocalIterator()
    usable = [(r[0], r[1], r[2] if len(r) > 2 else None) for r in rows if words(r[1])]
    usable.sort(key=lambda r: (str(r[0]), r[1]))
    known = Counter(word for _, question, _ in usable for word in set(words(question)))
    sizes = np.cumsum([0, *(len(words(question)) for _, question, _ in usable)]) // WORDS_PER_INDEX
    schema = f"doc_id {kinds[1]}, item_id {kinds[0]}, score double, overlap double, first_word long"
    result = docs.sparkSession.createDataFrame([], schema)
    for part in np.unique(sizes[:-1]):
        own = [usable[i] for i in np.flatnonzero(sizes[:-1] == part)]
        result = result.unionByName(query(docs, ItemIndex.of(own, share, known, len(usable)), overlap, schema))
    return result


def query(docs: DataFrame, index: ItemIndex, overlap: float, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    item_type = next((kind for name, kind in {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}.items() if f" item_id {name}," in schema), None)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, rows, found = shared.value, [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            for item, leak in sorted(own.leaks(words(text), overlap).items()):
                rows.append(row)
                found.append((own.ids[item], *leak))
        columns = list(zip(*found)) or [()] * 4
        types = [item_type, pa.float64(), pa.float64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))],
            ["doc_id", "item_id", "score", "overlap", "first_word"])

    return map_text(docs, ["doc_id"], work, schema)
