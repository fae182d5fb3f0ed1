"""Packing token sequences as a cutting-stock problem.

Documents are tokenized and cut only where they exceed a sequence. What remains is a histogram of piece
lengths, small whatever the corpus. A linear program over packing patterns is solved by column
generation: a knapsack program prices new patterns until none helps. The rounded patterns say how many
sequences hold which lengths; pieces take their places by rank within their length class.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import read_documents, store
from logweave.llm.word_numbers import number_words

CAPACITY = 4096
UNIT = 16  # lengths are rounded up to this many tokens in the linear program
END_ID = 2
RANK_BUCKETS = 1024
ENCODED_AT_ONCE = 4_000_000  # characters whose words a task holds as numbers
CACHED_WORDS = 300_000  # and as many parts of words, in each Python process

PIECES = "doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class WordEncoder:
    """Token ids of words as little-endian bytes. Beyond a fixed number, only those in use are remembered.

    Most tokenizers cut words into runs of letters, single digits and runs of other characters, in lower case.
    Where this one does, Western words are put together from their parts, which are far fewer than the words.
    """

    PARTS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
    SPECIAL = re.compile("[^!-~À-ÖØ-öø-ÿ]|['<]")  # other letters, contractions and special tokens go whole
    PROBES = ["River", "stone,", "a1b22", "(x)!?", "UPPER...", "*-*", "x_y", "$5.00", "zzzqqx", "Éclair", "größe;", "ÑÖ-ü"]

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.parts = Tokenizer.from_file(tokenizer_path), {}, {}
        self.by_parts = self._from_parts(self.PROBES) == self._whole(self.PROBES)

    def _whole(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _from_parts(self, words: list[str]) -> list[bytes]:
        cut = [self.PARTS.findall(word.lower()) for word in words]
        used = set().union(*cut)
        self.parts, new = self._room_for(used, self.parts)
        tokenize = self.tokenizer.model.tokenize
        self.parts.update((part, np.array([t.id for t in tokenize(part)], "<u4").tobytes()) for part in new if part.isascii())
        other = [part for part in new if not part.isascii()]
        self.parts.update(zip(other, self._whole(other)))
        return [b"".join([self.parts[part] for part in found]) for found in cut]

    @staticmethod
    def _room_for(used: set, cache: dict) -> tuple[dict, set]:
        """The cache, without what is not in use if it would grow too large, and what it lacks."""
        new = used - cache.keys()
        if len(cache) + len(new) > CACHED_WORDS:
            cache = {key: cache[key] for key in used - new}
        return cache, new

    def learn(self, words: set[bytes]) -> None:
        """Make sure that `known` has all these words."""
        self.known, new = self._room_for(words, self.known)
        new = list(new)
        texts = [word.decode() for word in new]
        whole = [not self.by_parts or self.SPECIAL.search(text) is not None for text in texts]
        for encode, chosen in ((self._whole, True), (self._from_parts, False)):
            self.known.update(zip([w for w, c in zip(new, whole) if c == chosen], encode([t for t, c in zip(texts, whole) if c == chosen])))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Distinct words are encoded, and all words gather theirs at once."""
        distinct, numbers, doc = number_words(texts)
        distinct = distinct.to_pylist()
        self.learn(set(distinct))
        known = [self.known[word] for word in distinct]
        ids, sizes = np.frombuffer(b"".join(known), "<u4"), np.fromiter(map(len, known), "int64", len(known)) // 4
        starts, lengths = (np.cumsum(sizes) - sizes)[numbers], sizes[numbers]
        ends = np.cumsum(lengths)
        gathered = ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())]
        last_words = np.searchsorted(doc, np.arange(1, len(texts)))
        return np.split(gathered, np.r_[0, ends][last_words])


def groups_of(texts: list[str], size: int) -> Iterator[slice]:
    """Successive texts of at most `size` characters together; a longer text stands alone."""
    first = held = 0
    for at, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(first, at)
            first, held = at, 0
        held += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of this Python process; later tasks find the words that earlier ones met."""
    return WordEncoder(tokenizer_path)


def tokenize(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
             keep_ids: bool = False, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most `capacity` tokens, each document ended by `end_id`; `ids` only with keep_ids.

    Tokens never span white space, so words are encoded once and remembered.
    NULL texts are empty and give the end token alone.
    """
    def pieces(batches):
        encoder, end = word_encoder(tokenizer_path), np.array([end_id], "<u4")
        columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
        for batch in batches:
            texts = [text if isinstance(text, str) else "" for text in batch[text_col]]
            for group in groups_of(texts, ENCODED_AT_ONCE):
                out = []
                for doc_id, ids in zip(batch[id_col].iloc[group], encoder.encode(texts[group])):
                    ids = np.concatenate([ids, end])
                    for at in range(0, len(ids), capacity):
                        piece = ids[at:at + capacity]
                        out.append((doc_id, at, len(piece), zlib.crc32(piece), len(ids), *([piece.astype("int32")] if keep_ids else [])))
                frame = pd.DataFrame(out, columns=columns)
                frame["doc_id"] = frame["doc_id"].astype(batch[id_col].dtype)
                yield frame

    schema = PIECES.format(id_type=dict(docs.dtypes)[id_col]) + ", ids array<int>" * keep_ids
    return docs.select(id_col, text_col).mapInPandas(pieces, schema)


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the counts of each size with the largest total value within the capacity."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = np.flatnonzero(sizes <= room)
        if len(fits):
            totals = best[room - sizes[fits]] + values[fits]
            if totals.max() > best[room] + 1e-12:
                best[room], choice[room] = totals.max(), fits[totals.argmax()]
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return best[capacity], counts


def solve_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """[(pattern, times)]: patterns as {size: count} that together hold exactly the demanded pieces.

    Column generation with a revised simplex over at most `capacity` sizes. Patterns are rounded down;
    the few pieces left over are placed largest first, each where it leaves the least room.
    """
    sizes = np.array(sorted(demand), dtype=int)
    need = np.array([demand[s] for s in sizes], dtype=float)
    patterns = np.diag((capacity // sizes).astype(float)) if len(sizes) else np.zeros((0, 0))
    while len(sizes):
        prices = np.linalg.solve(patterns.T, np.ones(len(sizes)))
        value, column = best_pattern(sizes, prices, capacity)
        # No packing needs fewer than (prices @ need) / value sequences: stop within half a sequence.
        if value <= 1 + 1e-7 or (prices @ need) * (1 - 1 / value) < 0.5:
            break
        times, direction = np.linalg.solve(patterns, np.stack([need, column], 1)).T
        ratios = np.where(direction > 1e-9, np.maximum(times, 0) / np.maximum(direction, 1e-9), np.inf)
        patterns[:, ratios.argmin()] = column
    result, left = [], need.astype(int)
    if len(sizes):
        for column, times in zip(patterns.T.astype(int), np.floor(np.linalg.solve(patterns, need) + 1e-9).astype(int)):
            if times > 0:
                result.append(({int(s): int(n) for s, n in zip(sizes, column) if n}, int(times)))
                left = left - column * times
    bins: list[tuple[int, Counter]] = []
    by_room: dict[int, list[int]] = {}
    for size, count in sorted(zip(sizes.tolist(), left.tolist()), reverse=True):
        for _ in range(count):
            room = next((r for r in range(size, capacity + 1) if by_room.get(r)), None)
            at = by_room[room].pop() if room is not None else len(bins)
            if room is None:
                bins.append((capacity, Counter()))
            held = bins[at][1]
            held[size] += 1
            bins[at] = (bins[at][0] - size, held)
            by_room.setdefault(bins[at][0], []).append(at)
    return result + [(dict(held), 1) for _, held in bins]


def pack(pieces: DataFrame, capacity: int = CAPACITY, unit: int = UNIT) -> DataFrame:
    """Add `sequence_id` and `offset` to stored pieces: no sequence exceeds the capacity or has gaps."""
    sized = pieces.withColumn("size_class", F.expr(f"int(ceil(length / {unit}))")).withColumn(
        "bucket", F.expr(f"int(pmod(xxhash64(doc_id, start, ids_crc32), {RANK_BUCKETS}))"))
    counts = store(sized.groupBy("size_class", "bucket").agg(F.count("*").alias("n")), "length-histogram")
    demand = {r["size_class"]: r["n"] for r in counts.groupBy("size_class").agg(F.sum("n").alias("n")).collect()}

    # Ranks of each class are dealt to the patterns in order: pattern by pattern, sequence by sequence.
    taken, sequences, runs = Counter(), 0, []
    for pattern, times in solve_patterns(demand, capacity // unit):
        for size, per_sequence in pattern.items():
            runs.append((size, taken[size], per_sequence, sequences))
            taken[size] += per_sequence * times
        sequences += times
    runs.sort()
    run_size, run_first, run_per, run_sequence = (np.array(x, dtype="int64") for x in (zip(*runs) if runs else [[]] * 4))

    @F.pandas_udf("bigint")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        at = np.searchsorted(run_size * (1 << 45) + run_first, size.to_numpy("int64") * (1 << 45) + rank.to_numpy(), "right") - 1
        return pd.Series(run_sequence[at] + (rank.to_numpy() - run_first[at]) // run_per[at])

    first = counts.selectExpr("size_class", "bucket", "sum(n) OVER (PARTITION BY size_class ORDER BY bucket) - n AS first_rank")
    ranked = sized.join(F.broadcast(first), ["size_class", "bucket"]).withColumn("rank", F.expr(
        "first_rank + row_number() OVER (PARTITION BY size_class, bucket ORDER BY doc_id, start, ids_crc32) - 1"))
    return ranked.withColumn("sequence_id", sequence_of("size_class", "rank")).withColumn("offset", F.expr(
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY size_class DESC, rank ROWS UNBOUNDED PRECEDING) - length"
    )).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens.

    The vocabulary comes from the folder that TOKENIZER_DIR names. Repeated rows are packed as often as
    they occur; an empty table gives an empty result.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(store(tokenize(read_documents(spark, data_dir), path), "pieces"))
