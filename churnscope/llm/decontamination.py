"""Find and remove benchmark passages in training documents.

All test items go into one generalised suffix automaton over words.  A
document's words are streamed through it, tracking at each word the longest
run that ends there and occurs in any item.  Where that run reaches the window
length, or is a whole item shorter than a window, its words are a match.

The automaton is built from a bounded number of item words.  A larger
benchmark is dealt over several automata, each with its own pass over the
documents, and the matches are merged per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnscope.llm.text_hashing import (
    NOT_ALPHANUMERIC,
    WordBlock,
    hash_words,
    lowered_byte_values,
    text_blocks,
    utf8_buffer,
)

MAX_AUTOMATON_BYTES = 2_000_000
"""Item text in one automaton; each byte takes up to about 100 bytes of a task's memory."""

_ROW, _TEXT = "__row", "__text"


class ItemAutomaton:
    """Suffix automaton of several word sequences, which finds their windows in a stream of words."""

    def __init__(self, items: list[list[int]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ending: list[list[int]] = [[]]
        self.whole: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(items):
            state = 0
            for word in words:
                state = self._append(state, word)
                self.ending[state].append(number)
            if 0 < len(words) < window:
                self.whole.setdefault(state, []).append((len(words), number))
        self.children: list[list[int]] = [[] for _ in self.link]
        for state, parent in enumerate(self.link[1:], 1):
            self.children[parent].append(state)
        self._holders: dict[int, frozenset[int]] = {}

    def _new_state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ending.append([])
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state reached by ``word`` whose longest string is one longer than ``state``'s."""
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._new_state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _append(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._new_state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def holders(self, state: int) -> frozenset[int]:
        """Items that contain the state's strings."""
        if state not in self._holders:
            found, below = set(), [state]
            while below:
                at = below.pop()
                found.update(self.ending[at])
                below.extend(self.children[at])
            self._holders[state] = frozenset(found)
        return self._holders[state]

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, frozenset[int]]]:
        """Yield (first word, end, items) for each place where a window or a whole shorter item ends."""
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            at = state
            while at > 0:
                if self.length[at] >= self.window > self.length[self.link[at]] and matched >= self.window:
                    yield end - self.window, end, self.holders(at)
                for size, number in self.whole.get(at, ()):
                    if size <= matched:
                        yield end - size, end, frozenset([number])
                at = self.link[at]


def _item_words(texts: list[str | None]) -> tuple[np.ndarray, list[list[int]]]:
    """The distinct word fingerprints of the items, sorted, and each item as numbers of these."""
    raw, bounds = utf8_buffer(pa.array(texts, pa.string()))
    block = hash_words(raw, bounds, NOT_ALPHANUMERIC, lowered_byte_values())
    vocabulary, numbers = np.unique(block.hashes, return_inverse=True)
    return vocabulary, [numbers[a:b].tolist() for a, b in zip(block.bounds[:-1], block.bounds[1:])]


def _known_runs(number: np.ndarray, bounds: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Runs of at least ``least`` words that all occur in the items, within one text."""
    known = np.concatenate([[False], number >= 0, [False]])
    edge = known[1:] != known[:-1]
    edge[bounds] |= known[1:][bounds] & known[:-1][bounds]
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    good = (ends - starts >= least) & known[1:][starts]
    return zip(starts[good].tolist(), ends[good].tolist())


_SPANS = pa.list_(
    pa.struct([(x, pa.int32()) for x in ("first", "stop", "first_byte", "stop_byte")])
)
_SPANS_SQL = "array<struct<first:int,stop:int,first_byte:int,stop_byte:int>>"


def _scan(rows: DataFrame, ids: list[str | None], texts: list[str | None], window: int) -> DataFrame:
    """Add word count, matched ranges and matched items of every text."""
    columns = rows.columns

    def match(part: pa.RecordBatch, block: WordBlock, origins: np.ndarray, vocabulary, automaton, least):
        spans: list[list[tuple[int, int]]] = [[] for _ in range(part.num_rows)]
        found: list[set[int]] = [set() for _ in range(part.num_rows)]
        number = np.searchsorted(vocabulary, block.hashes).clip(max=len(vocabulary) - 1)
        number = np.where(vocabulary[number] == block.hashes, number, -1)
        for start, end in _known_runs(number, block.bounds, least):
            text = int(np.searchsorted(block.bounds, start, side="right")) - 1
            for first, stop, holders in automaton.matches(number[start:end].tolist()):
                first, stop = first + start, stop + start
                while spans[text] and first <= spans[text][-1][1]:
                    before = spans[text].pop()
                    first, stop = min(first, before[0]), max(stop, before[1])
                spans[text].append((first, stop))
                found[text] |= holders
        places = [
            [(a - at, b - at, int(block.starts[a]) - origin, int(block.stops[b - 1]) - origin) for a, b in ranges]
            for ranges, at, origin in zip(spans, block.bounds.tolist(), origins.tolist())
        ]
        return places, [sorted({ids[n] for n in x if ids[n] is not None}) for x in found]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, items = _item_words(texts)
        automaton = ItemAutomaton(items, window)
        least = min([window, *(len(x) for x in items if x)])
        for batch in batches:
            for part, raw, bounds in text_blocks(batch, _TEXT):
                block = hash_words(raw, bounds, NOT_ALPHANUMERIC, lowered_byte_values())
                places, found = [[]] * part.num_rows, [[]] * part.num_rows
                if len(vocabulary):
                    places, found = match(part, block, bounds, vocabulary, automaton, least)
                names = [x.name for x in _SPANS.value_type]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in columns]
                    + [
                        pa.array(np.diff(block.bounds)),
                        pa.array([[dict(zip(names, x)) for x in ranges] for ranges in places], _SPANS),
                        pa.array(found, pa.list_(pa.string())),
                    ],
                    names=[*columns, "words", "new_spans", "new_items"],
                )

    added = StructType.fromDDL(f"words long, new_spans {_SPANS_SQL}, new_items array<string>")
    return rows.mapInArrow(scan, StructType([*rows.schema.fields, *added.fields]))


def _covered(spans: Column) -> Column:
    """Words in the union of the spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["stop"] - F.greatest(state["end"], span["first"]))
        return F.struct(F.greatest(state["end"], span["stop"]).alias("end"), (state["total"] + new).alias("total"))

    return F.aggregate(F.array_sort(spans), start, add, lambda state: state["total"])


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
) -> DataFrame:
    """Mark in every document the words that it shares with benchmark items.

    Texts are compared by their words: A-Z in lower case, split at every ASCII
    character that is no letter or digit.  A document word is hit when it lies
    in ``window`` consecutive words of one item, or in a whole item with fewer.

    Returns every input row and column with ``n_words``, ``n_hit``, ``items``
    (ids of the matched items as strings, each once, sorted) and ``spans``
    (ranges of matched words, with their places in the text's bytes), which
    replace columns of these names.  NULL and empty texts have no words; items
    without words match nothing, and items without an id are not listed.
    """
    items = benchmark.select(F.col(item_id_column).cast("string").alias("id"), F.col(item_text_column).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-total // MAX_AUTOMATON_BYTES) or 1
    others = [c for c in documents.columns if c != text_column]
    rows = documents.select(
        F.struct(*others, F.lit(0).alias("_")).alias(_ROW),
        F.col(text_column).alias(_TEXT),
        F.array().cast(_SPANS_SQL).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(groups)) == group).collect()
        found = _scan(rows, [x.id for x in own], [x.text for x in own], window)
        rows = found.select(
            _ROW,
            _TEXT,
            F.concat("spans", "new_spans").alias("spans"),
            F.array_sort(F.array_union("items", "new_items")).alias("items"),
        )
    marks = {"n_words": F.col("words"), "n_hit": _covered(F.concat("spans", "new_spans"))}
    marks |= {"items": F.array_sort(F.array_union("items", "new_items")), "spans": F.concat("spans", "new_spans")}
    kept = [F.col(_TEXT).alias(c) if c == text_column else F.col(_ROW)[c].alias(c) for c in documents.columns if c not in marks]
    return found.select(*kept, *(mark.alias(name) for name, mark in marks.items()))


def without_passages(text: Column, spans: Column) -> Column:
    """``text`` with the marked byte ranges cut out."""
    raw = F.coalesce(text, F.lit("")).cast("binary")

    def cut(state: Column, span: Column) -> Column:
        length = F.greatest(F.lit(0), span["first_byte"] - state["at"])
        piece = F.substring(raw, state["at"] + 1, length)
        return F.struct(F.greatest(state["at"], span["stop_byte"]).alias("at"), F.concat(state["kept"], piece).alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").cast("binary").alias("kept"))
    rest = lambda state: F.concat(state["kept"], F.substring(raw, state["at"] + 1, F.octet_length(raw)))
    return F.aggregate(F.array_sort(spans), start, cut, rest).cast("string")


def is_contaminated(one_in: int = 20) -> Column:
    """Whether hits make up one word in ``one_in`` or more, for rows of ``find_benchmark_passages``."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))


def contamination_job(spark, data_dir: str) -> DataFrame:
    """Words, words shared with benchmark items and the matched items, for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
