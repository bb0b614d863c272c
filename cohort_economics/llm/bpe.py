"""Exact byte-pair encoding of whole corpora, with the frequent words compiled into an automaton.

Spark counts the words of all texts. The frequent ones are encoded once and compiled into
a minimal acyclic transducer: words that end alike share states, and the numbers along a
word's path add up to its place in a list of ids. Tasks map the file into memory, look all
distinct words of a block up at once, and merge the others pair by pair in numpy. The
result equals that of the vocabulary's own tokenizer.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics.llm.text import BLOCK_BYTES, SpanHasher, row_blocks, utf8
from cohort_economics.session import materialize
from cohort_economics.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"
LEXICON_WORDS = 1 << 16
LEAST_SHARE = 4e-6
LONG_WORD = 96

_LETTER, _NUMBER, _SPACE, _SIGN, _APOSTROPHE = range(5)
_SHORT_FORMS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")
_hash_spans = SpanHasher()


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Letter, number, white space or other sign, for every code point."""
    classes = np.full(0x110000, _SIGN, np.uint8)
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for found in regex.finditer(pattern, text):
            first, last = (p + 0x800 * (p >= 0xD800) for p in (found.start(), found.end() - 1))
            classes[first:last + 1] = kind
    return classes


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte of valid UTF-8 belongs to."""
    table = _character_classes()
    classes = table[data]
    for lead in np.split(np.flatnonzero(data >= 0xC0), 1):
        size = 2 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
        for length, mask in ((2, 0x1F), (3, 0x0F), (4, 0x07)):
            at = lead[size == length]
            point = data[at].astype(np.int64) & mask
            for k in range(1, length):
                point = point << 6 | data[at + k] & 0x3F
            for k in range(length):
                classes[at + k] = table[point]
    return classes


def split_words(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where the words of GPT-2's split pattern begin; ``cuts`` are the starts of independent texts.

    A word is a run of letters, of numbers or of other signs with the one blank before it,
    a short form such as 's, or the white space that is left.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    kind = byte_classes(data)
    cut = np.zeros(size + 1, bool)
    cut[cuts] = True
    cut[size] = True
    first = np.ones(size + 1, bool)
    first[1:size] = kind[1:] != kind[:-1]
    first |= cut
    space = kind == _SPACE
    # The last character of white space before a word stands alone or, as a blank, leads the word.
    before = np.flatnonzero(first[1:size] & space[:-1] & ~space[1:] & ~cut[1:size])
    blank = data[before] == 0x20
    first[before[blank] + 1] = False
    start = before.copy()
    while (inner := (data[start] & 0xC0) == 0x80).any():
        start[inner] -= 1
    first[start] = True
    # An apostrophe alone between a word's end and letters may begin a short form.
    for at in np.flatnonzero((data == 0x27) & first[:size] & first[1:]):
        end = at + 1
        if end < size and kind[end] == _LETTER and not cut[end]:
            tail = bytes(data[end:end + 2])
            form = next((f for f in _SHORT_FORMS if tail.startswith(f)), b"")
            if form and not cut[end + 1:end + len(form)].any():
                first[end] = False
                first[end + len(form)] = True
    return np.flatnonzero(first[:size])


class Vocabulary:
    """Ids, byte strings and merge ranks of a byte-level BPE vocabulary file."""

    def __init__(self, text: str):
        model = json.loads(text)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        vocabulary = model["model"]["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in model["added_tokens"]}
        tokens = {i: bytes(letters[c] for c in word) for word, i in vocabulary.items()}
        tokens |= {i: content for content, i in self.special.items()}
        content = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(c) for c in content], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        pairs = np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in merges], np.int64)
        joined = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        slots = 1 << int(np.ceil(np.log2(len(pairs) * 4)))
        self.mask, self.keys = slots - 1, np.full(slots, -1, np.int64)
        self.ranks, self.joined = np.full(slots, len(pairs), np.int64), joined
        self.none = len(pairs)
        left, place = np.arange(len(pairs)), self._slot(pairs)
        while len(left):
            free = self.keys[place] < 0
            _, winner = np.unique(np.where(free, place, -1 - np.arange(len(place))), return_index=True)
            winner = winner[free[winner]]
            self.keys[place[winner]], self.ranks[place[winner]] = pairs[left[winner]], left[winner]
            rest = np.ones(len(left), bool)
            rest[winner] = False
            left, place = left[rest], (place[rest] + 1) & self.mask

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        mixed = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(40)).astype(np.int64) & self.mask

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids; ``none`` for pairs that never merge."""
        pairs = left << 20 | right
        place = self._slot(pairs)
        found = self.keys[place]
        ranks = np.where(found == pairs, self.ranks[place], self.none)
        open_ = np.flatnonzero((found != pairs) & (found >= 0))
        while len(open_):
            place[open_] = (place[open_] + 1) & self.mask
            found = self.keys[place[open_]]
            hit = found == pairs[open_]
            ranks[open_[hit]] = self.ranks[place[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return ranks

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, given their bytes one after the other, and the number of ids of each."""
        ids, owner = self.byte_ids[data], np.repeat(np.arange(len(sizes)), sizes)
        done_ids, done_owner = [], []
        for word in np.flatnonzero(sizes > LONG_WORD):
            done_ids.append(self._merge_long(ids[owner == word] if len(sizes) < 64 else
                                             ids[np.searchsorted(owner, word):np.searchsorted(owner, word, "right")]))
            done_owner.append(np.full(len(done_ids[-1]), word))
        short = sizes[owner] <= LONG_WORD
        ids, owner = ids[short], owner[short]
        while len(ids):
            ranks = np.full(len(ids), self.none)
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            ranks[inner] = self.rank(ids[inner], ids[inner + 1])
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            least = np.minimum.reduceat(ranks, starts)
            least = np.repeat(least, np.diff(np.append(starts, len(ids))))
            over = least == self.none
            done_ids.append(ids[over])
            done_owner.append(owner[over])
            chosen = (ranks == least) & ~over
            run = np.flatnonzero(chosen)
            if len(run):
                # Of overlapping equal pairs, as in "aaa", the first, third, ... merge.
                head = np.concatenate([[True], np.diff(run) > 1])
                within = np.arange(len(run)) - np.flatnonzero(head)[np.cumsum(head) - 1]
                run = run[within % 2 == 0]
                ids[run] = self.joined[ranks[run]]
            keep = ~over
            keep[run + 1] = False
            ids, owner = ids[keep], owner[keep]
        ids, owner = np.concatenate([np.zeros(0, np.int64), *done_ids]), np.concatenate([np.zeros(0, np.int64), *done_owner])
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The ids of one long word, by a queue of pairs, in time n log n."""
        token, ranks = ids.tolist(), self.rank(ids[:-1], ids[1:])
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        queue = [(int(ranks[i]), i, token[i], token[i + 1]) for i in np.flatnonzero(ranks < self.none).tolist()]
        heapq.heapify(queue)
        known: dict[tuple[int, int], int] = {}
        while queue:
            rank, at, left, right = heapq.heappop(queue)
            follower = after[at]
            if token[at] != left or follower >= len(token) or token[follower] != right:
                continue
            token[at], token[follower] = int(self.joined[rank]), -1
            after[at] = after[follower]
            if after[at] < len(token):
                before[after[at]] = at
            for i, j in ((before[at], at), (at, after[at])):
                if i >= 0 and j < len(token):
                    pair = token[i], token[j]
                    if pair not in known:
                        known[pair] = int(self.rank(np.array([pair[0]]), np.array([pair[1]]))[0])
                    if known[pair] < self.none:
                        heapq.heappush(queue, (known[pair], i, *pair))
        return np.array([t for t in token if t >= 0], np.int64)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices starts[0], starts[0]+1, ... of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Lexicon:
    """A minimal acyclic transducer from words to their ids, in one array that can be mapped into memory."""

    @staticmethod
    def build(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
        """Compile words, adding them in order and merging equal states as soon as they are final."""
        words = sorted(set(words) - {b""})
        register: dict[tuple, int] = {}
        moves: list[list[tuple[int, int]]] = []      # state -> (byte, next state)
        counts: list[int] = []                       # state -> words that end at or below it
        finals: list[bool] = []

        def freeze(final: bool, edges: list[tuple[int, int]]) -> int:
            key = (final, *edges)
            if key not in register:
                register[key] = len(moves)
                moves.append(edges)
                finals.append(final)
                counts.append(final + sum(counts[state] for _, state in edges))
            return register[key]

        path: list[tuple[bool, list]] = [(False, [])]
        last = b""
        for word in [*words, b""]:
            shared = len(os.path.commonprefix([word, last]))
            while len(path) > shared + 1:
                state = freeze(*path.pop())
                path[-1][1].append((last[len(path) - 1], state))
            for _ in word[shared:]:
                path.append((False, []))
            path[-1] = (bool(word), path[-1][1]) if word else path[-1]
            last = word
        root = freeze(*path[0])
        edges = []
        for state, out in enumerate(moves):
            skipped = int(finals[state])
            for byte, target in out:
                edges.append((state << 8 | byte, target, skipped))
                skipped += counts[target]
        table = np.array(sorted(edges), np.int64).reshape(-1, 3)
        ids, sizes = vocabulary.merge(np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64))
        parts = [table[:, 0], table[:, 1], table[:, 2], np.array(finals, np.int64), np.cumsum(sizes) - sizes, sizes, ids]
        return np.concatenate([np.array([root, *map(len, parts)], np.int64), *parts])

    def __init__(self, array: np.ndarray):
        self.root, parts, at = int(array[0]), [], 8
        for size in array[1:8]:
            parts.append(array[at:at + int(size)])
            at += int(size)
        self.keys, self.targets, self.skips, self.finals, self.starts, self.sizes, self.ids = parts

    def find(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The place of each word in the lexicon, or -1, following all words at once."""
        places = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return places
        live, state, total = np.arange(len(starts)), np.full(len(starts), self.root), np.zeros(len(starts), np.int64)
        depth = 0
        while len(live):
            ended = sizes[live] == depth
            word = live[ended]
            places[word] = np.where(self.finals[state[ended]] > 0, total[ended], -1)
            live, state, total = live[~ended], state[~ended], total[~ended]
            key = state << 8 | data[starts[live] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            live, edge = live[known], edge[known]
            state, total = self.targets[edge], total[known] + self.skips[edge]
            depth += 1
        return places


def _words(data: np.ndarray, bounds: np.ndarray, special: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the words of texts that begin at ``bounds``, and the special token that a word is (or -1)."""
    cuts, marks = [bounds[:-1][bounds[:-1] < len(data)]], {}
    raw = data.tobytes()
    for content, number in special.items():
        at = raw.find(content)
        while at >= 0:
            text = np.searchsorted(bounds, at, "right")
            if at + len(content) <= bounds[text]:
                marks[at] = number, len(content)
                at = raw.find(content, at + len(content))
            else:
                at = raw.find(content, at + 1)
    for at, (_, size) in marks.items():
        cuts.append(np.array([p for p in (at, at + size) if p < len(data)], np.int64))
    starts = split_words(data, np.concatenate(cuts))
    token = np.full(len(starts), -1)
    for at, (number, size) in marks.items():
        token[np.searchsorted(starts, at)] = number
        inner = slice(np.searchsorted(starts, at) + 1, np.searchsorted(starts, at + size))
        token[inner] = -2
    if marks:
        starts, token = starts[token != -2], token[token != -2]
    return starts, token


def _distinct(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One start and size for each distinct word, the word that each is equal to, and how often each occurs."""
    ends = np.append(starts[1:], len(data))
    _, first, same, times = np.unique(_hash_spans(data, starts, ends), return_index=True, return_inverse=True,
                                      return_counts=True)
    return starts[first], (ends - starts)[first], same, times


def encode(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary,
           lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Ids of whole texts one after the other, and where each text's ids begin (one more at the end)."""
    block, bounds = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    if not len(block):
        return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    word_starts, token = _words(block, bounds, vocabulary.special)
    starts, sizes, same, _ = _distinct(block, word_starts)
    place = lexicon.find(block, starts, sizes)
    new = np.flatnonzero(place < 0)
    new_ids, new_sizes = vocabulary.merge(block[ragged(starts[new], sizes[new])], sizes[new])
    first, count = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    old = place >= 0
    first[old], count[old] = lexicon.starts[place[old]], lexicon.sizes[place[old]]
    first[new], count[new] = len(lexicon.ids) + np.cumsum(new_sizes) - new_sizes, new_sizes
    pool = np.concatenate([lexicon.ids, new_ids, np.array(list(vocabulary.special.values()), np.int64)])
    first, count = first[same], count[same]
    for k, number in enumerate(vocabulary.special.values()):
        first[token == number], count[token == number] = len(lexicon.ids) + len(new_ids) + k, 1
    total = np.concatenate([[0], np.cumsum(count)])
    return pool[ragged(first, count)], total[np.searchsorted(word_starts, bounds)]


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """The text of a list of ids in UTF-8; bytes that are no UTF-8 become replacement characters."""
    raw = vocabulary.content[ragged(vocabulary.starts[ids], vocabulary.sizes[ids])].tobytes()
    return raw.decode("utf-8", "replace").encode()


def _vocabulary_path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Vocabulary(file.read())


@lru_cache(maxsize=2)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


@lru_cache(maxsize=1)
def _outbox() -> tempfile.TemporaryDirectory:
    """Folder of files that the driver offers to executors; it goes when the driver ends."""
    return tempfile.TemporaryDirectory()


def _ship(spark: SparkSession, array: np.ndarray) -> str:
    """Offer an array to every executor as a file of its own; returns its name there."""
    path = os.path.join(os.path.realpath(_outbox().name), f"lexicon-{uuid.uuid4().hex}.npy")
    np.save(path, array)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


class Encoder:
    """A vocabulary and the lexicon of a corpus's frequent words, present on every executor."""

    def __init__(self, documents: DataFrame, tokenizer: str | None = None, words: int = LEXICON_WORDS):
        """Compile the most frequent words of the ``text`` column, at most ``words`` of them.

        Every text is counted. A task reports a word if it makes up a few millionths of
        the task's words; rarer words would not enter the lexicon. What the lexicon lacks
        is merged when it occurs, so its size changes the speed and never the result.
        """
        self.spark = documents.sparkSession
        with open(_vocabulary_path(tokenizer), encoding="utf-8") as file:
            text = file.read()
        vocabulary = Vocabulary(text)
        self.special = vocabulary.special
        self.spark.sparkContext.addFile(_vocabulary_path(tokenizer))
        self.vocabulary = os.path.basename(_vocabulary_path(tokenizer))
        special = vocabulary.special

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[bytes, int] = {}
            total = 0
            for batch in batches:
                data, offsets = utf8(batch.column("text"))
                for first, last in row_blocks(offsets, BLOCK_BYTES):
                    block, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
                    starts, token = _words(block, bounds, special)
                    total += len(starts)
                    starts, sizes, _, times = _distinct(block, starts)
                    often = np.flatnonzero((times > LEAST_SHARE * len(token)) & (times > 1) & (sizes <= LONG_WORD))
                    for start, size, n in zip(starts[often], sizes[often], times[often].tolist(), strict=True):
                        word = block[start:start + size].tobytes()
                        found[word] = found.get(word, 0) + n
            kept = [(None, total), *((w, n) for w, n in found.items() if n > LEAST_SHARE * total)]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.binary()),
                                              pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        counts = materialize(self.spark, documents.select("text").mapInArrow(count, "word binary, n long")
                             .groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
        total = counts.where("word IS NULL").first()
        # Only so many words can have this share of all words, however many tasks look for them.
        frequent = (counts.where(F.col("word").isNotNull() & (F.col("n") * (4 * words) >= (total["n"] if total else 0)))
                    .orderBy(F.desc("n"), "word").limit(words).toArrow())
        array = Lexicon.build(frequent["word"].to_pylist(), vocabulary)
        self.lexicon = _ship(self.spark, array)

    def map(self, documents: DataFrame, added: dict[str, str], columns: Callable) -> DataFrame:
        """Encode texts and add columns computed from their ids.

        ``added`` names the columns and their types. ``columns`` gets the ids of a block of
        texts, the bounds of each text and the vocabulary, and returns one Arrow array each.
        """
        documents = documents.drop(*added)
        names, vocabulary_name, lexicon_name = documents.columns, self.vocabulary, self.lexicon

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, lexicon = _vocabulary(vocabulary_name), _lexicon(lexicon_name)
            for batch in batches:
                data, offsets = utf8(batch.column(names.index("text")))
                for first, last in row_blocks(offsets, BLOCK_BYTES):
                    ids, bounds = encode(data, offsets[first:last + 1], vocabulary, lexicon)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(first, last - first).columns, *columns(ids, bounds, vocabulary)], [*names, *added])

        kinds = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in documents.schema.fields]
        return documents.mapInArrow(run, ", ".join([*kinds, *(f"{name} {kind}" for name, kind in added.items())]))

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add ``ids`` (array<int>) to documents with a ``text`` column; a null or empty text has no ids."""
        return self.map(documents, {"ids": "array<int>"}, lambda ids, bounds, _: [
            pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))])

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add ``decoded``, the text of the ``ids`` column; null ids have an empty text."""
        encoded = encoded.drop("decoded")
        names, vocabulary_name = encoded.columns, self.vocabulary

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary = _vocabulary(vocabulary_name)
            for batch in batches:
                lists = batch.column(names.index("ids"))
                texts = [decode(np.asarray(x.values, dtype=np.int64) if x.is_valid else np.zeros(0, np.int64), vocabulary)
                         for x in lists]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                                 [*names, "decoded"])

        kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
        return encoded.mapInArrow(run, f"{kinds}, decoded string")


def _digests(ids: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> list[pa.Array]:
    """Number of ids, and SHA-256 of the ids as 32-bit numbers and of the text decoded from them."""
    texts = [ids[first:last] for first, last in zip(bounds[:-1], bounds[1:], strict=True)]
    return [pa.array(np.diff(bounds), pa.int64()),
            pa.array([hashlib.sha256(text.astype("<u4").tobytes()).hexdigest() for text in texts], pa.string()),
            pa.array([hashlib.sha256(decode(text, vocabulary)).hexdigest() for text in texts], pa.string())]


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""
    documents = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    return Encoder(documents).map(documents, {
        "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, _digests).drop("text")
