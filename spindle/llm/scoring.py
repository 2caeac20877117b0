"""Language-model scores of whole texts.

The model mixes two predictions of every word: how often the word occurs in the
training texts, and what a causal self-attention model expects of its subwords
in context. Both learn from all training texts: every task sums up what it finds in its
share of the corpus, and the sums of all tasks give the model. Texts are cut into subwords once. The most frequent words
(a fixed number) go to every task; a text's other words look their counts up
through a join, so the vocabulary may grow with the corpus.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.attention import MIXTURE, Attention, lay_out, learn
from spindle.llm.corpus import read_corpus
from spindle.llm.packing import encoder, vocabulary_file
from spindle.llm.words import Words, find_words, mix, range_hash, slices, text_bytes
from spindle.session import checkpoint_table

FREQUENT_WORDS = 1 << 17
ATTENTION_SHARE = 0.5
END = np.uint64(0)  # stands for the end of a text among word hashes
MERGE_AT = 1 << 18


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text begins."""
    texts = np.arange(len(words.first))
    hashes = np.full(len(words.hash) + len(texts) - 1, END)
    hashes[np.arange(len(words.hash)) + words.owner()] = words.hash
    return hashes, words.first + texts


def _token_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of several texts and where each text's begin."""
    size = lists.value_lengths().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(size))


def _token_slices(batch: pa.RecordBatch, size: int = 1 << 17) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``size`` tokens, at least one row each, with their ``_token_lists``."""
    bounds = np.append(0, np.cumsum(batch.column("tokens").value_lengths().to_numpy(zero_copy_only=False)))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        part = batch.slice(at, to - at)
        yield part, *_token_lists(part.column("tokens"))
        at = to


def token_words(tokens: np.ndarray, openers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (or end of a text) from its subwords, and where its subwords begin.

    Equal words have equal subwords, the first of which is the only one in ``openers``.
    """
    first = np.append(np.flatnonzero(openers[tokens]), len(tokens))
    return range_hash(mix(tokens.astype(np.uint64) + np.uint64(1)), first[:-1], first[1:]), first


def _count_words(openers: np.ndarray):
    def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        if not found:
            return []
        word, at = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
        return [(word, np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64))]

    def rows(word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for _, tokens, _ in _token_slices(batch):
                found.append(np.unique(token_words(tokens, openers)[0], return_counts=True))
                size += len(found[-1][0])
                if size > 4 * MERGE_AT:
                    found = merged(found)
                    size = len(found[0][0])
                    if size > MERGE_AT:
                        yield rows(*found[0])
                        found, size = [], 0
        for word, n in merged(found):
            yield rows(word, n)
    return run


class Subwords:
    """Subword ids of words, remembered from slice to slice."""

    def __init__(self, ranks: bytes):
        self.encoder = encoder(ranks)
        self.end_id = self.encoder.n_vocab - 1
        self.openers = np.array([t == self.end_id or self.encoder.decode_single_token_bytes(t)[:1] == b" "
                                 for t in range(self.encoder.n_vocab)])
        self.clear()

    def clear(self) -> None:
        self.place = {int(END): 0}
        self.ids, self.begin = array("i", [self.end_id]), array("q", [0, 1])

    def tokens(self, texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of all ``texts``, an end after each, and where each text begins."""
        if len(self.place) > MERGE_AT:
            self.clear()
        hashes, bounds = with_ends(words)
        distinct, sample, where = np.unique(hashes, return_index=True, return_inverse=True)
        places = [self.place.get(word, -1) for word in distinct.tolist()]
        places = np.array(places, np.int64)
        if len(new := np.flatnonzero(places < 0)):
            at = sample[new] - np.searchsorted(bounds, sample[new], "right") + 1  # no end comes before the first text
            self._add(text_bytes(texts)[0].tobytes(), words.start[at].tolist(), words.end[at].tolist())
            places[new] = np.arange(len(self.begin) - 1 - len(new), len(self.begin) - 1)
            self.place.update(zip(distinct[new].tolist(), places[new].tolist()))
        begin, places = np.array(self.begin), places[where]
        count = begin[places + 1] - begin[places]
        first = np.concatenate([[0], np.cumsum(count)])
        inside = np.arange(first[-1]) - np.repeat(first[:-1], count)
        return np.array(self.ids, np.int32)[np.repeat(begin[places], count) + inside], first[bounds]

    def _add(self, raw: bytes, starts: list[int], ends: list[int]) -> None:
        """Encode new words, all at once where none holds white space beyond ASCII, which could join with a neighbour's."""
        joined = b" ".join([b"", *(raw[start:end] for start, end in zip(starts, ends))]).lower().decode()
        words = joined.split(" ")[1:]
        together = len(joined.split()) == len(words)
        for text in [joined] if together else [" " + word for word in words]:
            ids = np.array(self.encoder.encode_ordinary(text), np.int32)
            begin = np.flatnonzero(self.openers[ids]) if together else np.zeros(1, np.int64)
            self.begin.extend((begin[1:] + len(self.ids)).tolist())
            self.ids.frombytes(ids.tobytes())
            self.begin.append(len(self.ids))


def word_scores(model: Attention, tokens: np.ndarray, first: np.ndarray, texts: np.ndarray,
                openers: np.ndarray) -> np.ndarray:
    """Natural log probability of each word in context.

    A word is known to begin where it does and has to end where it does, so
    that the probabilities of all words in its place add up to one.
    """
    end_id = len(openers) - 1
    inputs, at = lay_out(tokens, first[texts], end_id + 2, end_id + 1)
    token, opener = model.log_probability(inputs, at, tokens, openers)
    opens = opener[first[:-1]]
    closes = np.append(opens[1:], 0)
    closes[texts[1:] - 1] = 0  # nothing follows the end of a text
    return np.add.reduceat(token, first[:-1]).astype(float) - opens + closes


def _tokenised(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(ranks)
        for batch in batches:
            for part in slices(batch, size=1 << 19):
                tokens, first = subwords.tokens(part.column("text"), find_words(part.column("text"), fold_case=True))
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(tokens))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), lists],
                                                 ["doc_id", "held_out", "tokens"])
    return run


def tokenised(docs: DataFrame, held_out: Column, ranks: bytes) -> DataFrame:
    """``doc_id, held_out`` and the subword ``tokens`` of every text, written once."""
    return checkpoint_table(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out")).mapInArrow(
            _tokenised(ranks), "doc_id long, held_out boolean, tokens array<int>"), "tokenised")


def _score(openers: np.ndarray, model: Attention, frequent: np.ndarray, counts: np.ndarray, total: int, distinct: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part, tokens, begin in _token_slices(batch):
                hashes, first = token_words(tokens, openers)
                texts = np.searchsorted(first, begin)
                attention = word_scores(model, tokens, first, texts, openers)
                at = np.minimum(np.searchsorted(frequent, hashes), max(0, len(frequent) - 1))
                known = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
                plain = (counts[at] + 1) / (total + distinct + 1) if len(frequent) else np.ones(len(hashes))
                mixed = (1 - ATTENTION_SHARE) * plain + ATTENTION_SHARE * np.exp(attention)
                sums = [np.add.reduceat(np.where(known, x, 0), texts[:-1]) for x in (1, np.log10(plain), np.log10(mixed))]
                rows = row + np.arange(len(part))
                row += len(part)
                rare, owner = np.flatnonzero(~known), np.repeat(np.arange(len(part)), np.diff(texts))
                none = lambda kind: pa.nulls(len(rare), kind)
                empty = lambda kind: pa.nulls(len(part), kind)
                for columns in (
                    [rows, part.column("doc_id"), part.column("held_out"), np.diff(texts), sums[0].astype(np.int64),
                     sums[1], sums[2], empty(pa.int64()), empty(pa.float64())],
                    [rows[owner[rare]], none(pa.int64()), none(pa.bool_()), none(pa.int64()), none(pa.int64()),
                     none(pa.float64()), none(pa.float64()), hashes[rare].view(np.int64), attention[rare]],
                ):
                    yield pa.RecordBatch.from_arrays(
                        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                        ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "word", "attention"])
    return run


def _summed(add: Callable[..., None], tables: int, vocabulary: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((tables, vocabulary + 2, MIXTURE), np.float32)
        for batch in batches:
            for _, tokens, first in _token_slices(batch):
                add(*lay_out(tokens, first, vocabulary + 1, vocabulary), tokens, sums)
        rows = sums.reshape(-1, MIXTURE)
        ids = np.flatnonzero(rows.any(1))
        for part in np.array_split(ids, 1 + len(ids) // 10000):
            yield pa.RecordBatch.from_arrays([pa.array(part), *map(pa.array, rows[part].T.copy())],
                                             ["id", *(f"c{i}" for i in range(MIXTURE))])
    return run


def learn_attention(training: DataFrame, vocabulary: int) -> Attention:
    """Train the attention model on the ``tokens`` of all texts."""
    columns = [f"c{i}" for i in range(MIXTURE)]

    def total(add: Callable[..., None], tables: int) -> np.ndarray:
        found = training.select("tokens").mapInArrow(
            _summed(add, tables, vocabulary), ", ".join(["id long", *(f"{c} float" for c in columns)])).groupBy("id").agg(
            *(F.sum(c).cast("float").alias(c) for c in columns)).toArrow()  # at most a row per token and table
        sums = np.zeros((tables * (vocabulary + 2), MIXTURE), np.float32)
        sums[found.column("id").to_numpy()] = np.column_stack([found.column(c).to_numpy() for c in columns])
        return sums.reshape(tables, -1, MIXTURE)
    return learn(vocabulary, total)


def score_texts(docs: DataFrame, held_out: Column, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every text under a model that has not seen the ``held_out`` rows.

    Words are lower-cased (A-Z); the end of a text counts as a word. Returns per
    row ``doc_id, held_out, n_tokens, n_known`` (words the training texts
    hold), ``train_tokens`` (words in all training texts), ``base_score`` (words
    by frequency alone, add-one smoothed) and ``score``. A null text is empty and
    has its end only. Rows where ``held_out`` is null are learnt from.
    """
    ranks = vocabulary_file(tokenizer_dir)
    openers = Subwords(ranks).openers
    docs = tokenised(docs, held_out, ranks)
    training = docs.where(~F.col("held_out"))
    vocabulary = checkpoint_table(
        training.select("tokens").mapInArrow(_count_words(openers), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
        "word_counts")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    words, counts = frequent.column("word").to_numpy().view(np.uint64), frequent.column("n").to_numpy()
    order = np.argsort(words)
    scored = checkpoint_table(docs.mapInArrow(
        _score(openers, learn_attention(training, len(openers)), words[order], counts[order], total, distinct),
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
        "word long, attention double"), "scores")
    plain = (F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total + distinct + 1))
    rest = (scored.where("word is not null").select("row", "word", "attention").join(vocabulary, "word", "left")
            .groupBy("row").agg(
                F.count("n").alias("more_known"), F.sum(F.log10(plain)).alias("more_base"),
                F.sum(F.log10((1 - ATTENTION_SHARE) * plain + ATTENTION_SHARE * F.exp("attention"))).alias("more")))
    add = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.where("word is null").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", add("n_known", "more_known"),
        F.lit(total).cast("long").alias("train_tokens"), add("base_score", "more_base"), add("score", "more"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents; one document in seven, by a hash of its id, is held out."""
    return score_texts(read_corpus(spark, base), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
