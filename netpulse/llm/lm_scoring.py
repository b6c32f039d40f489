"""Language-model scores of whole texts, beside a word-count baseline.

Everything is learned from the documents that aren't held out.  Word counts,
subword counts and class bigrams cover all of them, and the attention layer
trains on all of their windows, which are dealt over the rounds: in each round
the tasks train copies of the model on their own windows, and the copies' mean,
each weight's by the batches that changed it, starts the next round.  A token's
probability is the model's, mixed with how often its id followed the one before.

Pairs of ids are counted like words: the frequent ones go to tasks as a table,
the others, whose number grows with the corpus, are joined.

The baseline looks up every word's count.  Words above a ``2 ** -18`` share of
all tokens number at most ``2 ** 18``, so tasks get those as a dictionary; the
others are joined, and none of them is frequent enough to crowd a task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.attention import CLASSES, IDS, ROWS, WIDTH, AttentionModel, Tree, windows
from netpulse.llm.subwords import encoder, tokenizer_file
from netpulse.session import fresh_dir
from netpulse.sources.tables import read_table

#: Id of the subword that ends a text; ids must be below 65,536.
END_ID = 50256
HEAD = 1 << 18
#: Every window is trained on in one of so many rounds.
ROUNDS = 4
RATE = 3e-3
#: Words counted by a task before it hands over its counts; tokens scored or trained on at a time.
COUNTED = 400_000
SCORED = 1 << 18
#: Texts encoded at a time.
ENCODED = 512
#: Largest part of a probability that the counted pairs have, and the count of the id before at which they have half of it.
PAIR_PART = 0.3
PAIR_HALF = 30
#: Rows of weights that are handed over together.
BLOCK = 4096

Batches = Iterator[pa.RecordBatch]


def lower_words(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """Columns ``word`` (binary) and ``n`` over all texts."""
    def count(batches: Batches) -> Batches:
        found: Counter[bytes] = Counter()

        def packed() -> pa.RecordBatch:
            columns = [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(lower_words(text.as_py()))
                if len(found) > COUNTED:
                    yield packed()
                    found.clear()
        yield packed()

    return docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encoded_texts(docs: DataFrame, vocabulary: str, frequent: dict[bytes, float], end_id: int) -> DataFrame:
    """Per row of ``id, held_out, text``: subword ids, and the baseline's part for frequent words.

    ``rare`` holds the other words, ``known`` and ``base`` count the frequent
    ones and sum their logarithms.
    """
    end = end_id.to_bytes(2, "little")
    names = ["id", "held_out", "n_tokens", "known", "base", "rare", "ids"]

    def encode(batches: Batches) -> Batches:
        subwords = encoder(vocabulary, special_as_text=True).encode_all
        for batch in batches:
            rows = []
            for at in range(0, len(batch), ENCODED):
                texts = [lower_words(text.as_py()) for text in batch.column(2)[at:at + ENCODED]]
                lines = [b"".join(b" " + w for w in words).decode("utf-8", "surrogatepass") for words in texts]
                for words, found in zip(texts, subwords(lines)):
                    logs = [x for x in map(frequent.get, words) if x is not None]
                    rare = [w for w in words if w not in frequent]
                    ids = np.frombuffer(found, "<u4").astype("<u2").tobytes() + end
                    rows.append((len(words) + 1, len(logs), float(sum(logs)), rare, ids))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.binary()]
            found = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *found], names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"id {kind}, held_out boolean, n_tokens long, known long, base double,"
                                   " rare array<binary>, ids binary")


def count_ids(total: np.ndarray, ids: np.ndarray) -> None:
    np.add.at(total, ids, 1)


def count_pairs(total: np.ndarray, kinds: np.ndarray) -> None:
    np.add.at(total, np.roll(kinds, 1) * CLASSES + kinds, 1)


def summed(rows: DataFrame, count, size: int) -> np.ndarray:
    """Sum over tasks of what ``count`` finds in their ``ids``: ``size`` numbers by position."""
    def partial(batches: Batches) -> Batches:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                count(total, np.frombuffer(ids.as_py(), "<u2"))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = rows.select("ids").mapInArrow(partial, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, np.int64)
    total[found["at"].to_numpy()] = found["n"].to_numpy()
    return total


def in_parts(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Positions of texts, cut into runs of about ``SCORED`` tokens."""
    ends = np.cumsum([len(t) for t in texts])
    return np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // SCORED)) + 1)


def dealt_windows(texts: list[np.ndarray], numbers: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and targets of the windows whose turn it is, in random order.

    Texts' own ``numbers`` shift the deal, so that short texts spread over the rounds.
    """
    seen, targets, owner = windows(texts)
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    chosen = np.flatnonzero((place + numbers[owner]) % ROUNDS == turn)
    chosen = np.random.default_rng(len(chosen)).permutation(chosen)
    return seen[chosen], targets[chosen]


def mean_weights(changed: DataFrame, start: np.ndarray) -> np.ndarray:
    """The mean of each row of weights over the copies that changed it; other rows stay as they were."""
    def add(batches: Batches) -> Batches:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, rows, values in zip(*(c.to_pylist() for c in batch.columns)):
                total.setdefault(block, np.zeros((BLOCK, WIDTH + 1)))[np.frombuffer(rows, "<i4")] += np.frombuffer(values, "<f4").reshape(-1, WIDTH + 1)
        for block, sums in total.items():
            rows = np.flatnonzero(sums[:, -1])
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([rows.astype("<i4").tobytes()]),
                                              pa.array([(sums[rows, :-1] / sums[rows, -1:]).astype("<f4").tobytes()])], ["block", "rows", "values"])

    weights = start.copy()
    for found in changed.repartition("block").mapInArrow(add, "block long, rows binary, values binary").toArrow().to_pylist():
        weights[np.frombuffer(found["rows"], "<i4") + found["block"] * BLOCK] = np.frombuffer(found["values"], "<f4").reshape(-1, WIDTH)
    return weights


def trained_weights(rows: DataFrame, counted: Broadcast) -> np.ndarray:
    """Train copies of the model where the texts are, and average them after each round."""
    weights = AttentionModel(*counted.value).weights
    for turn in range(ROUNDS):
        start, rate = weights, RATE if turn < ROUNDS - 1 else RATE / 3

        def train(batches: Batches) -> Batches:
            copy = AttentionModel(*counted.value, start)
            for batch in batches:
                numbers = batch.column(0).to_numpy()
                texts = [np.frombuffer(ids.as_py(), "<u2") for ids in batch.column(1)]
                for part in in_parts(texts):
                    copy.train(*dealt_windows([texts[k] for k in part], numbers[part], turn), rate)
            for block in range(-(-ROWS // BLOCK)):
                size = copy.changes[block * BLOCK:(block + 1) * BLOCK, None]
                at = np.flatnonzero(size)
                if len(at):
                    values = np.hstack([copy.weights[at + block * BLOCK] * size[at], size[at]]).astype("<f4")
                    yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([at.astype("<i4").tobytes()]), pa.array([values.tobytes()])],
                                                     ["block", "rows", "values"])

        changed = rows.select("row", "ids").mapInArrow(train, "block long, rows binary, values binary")
        weights = mean_weights(changed, start)
    return weights


def id_pairs(ids: np.ndarray) -> np.ndarray:
    """Each id of a text with the one before it, as one number; the first follows the text's end."""
    ids = ids.astype(np.int64)
    return np.concatenate([ids[-1:], ids[:-1]]) * IDS + ids


def pair_counts(rows: DataFrame) -> DataFrame:
    """Columns ``pair`` and ``n`` over all texts."""
    def count(batches: Batches) -> Batches:
        for batch in batches:
            texts = [np.frombuffer(ids.as_py(), "<u2") for ids in batch.column(0)]
            for part in in_parts(texts):
                pairs, n = np.unique(np.concatenate([id_pairs(texts[k]) for k in part]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return rows.select("ids").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def model_scores(rows: DataFrame, counted: Broadcast, weights: np.ndarray, counts: np.ndarray, pairs: DataFrame) -> DataFrame:
    """Columns ``row`` and ``score``: the log10 probability of each text's ids."""
    is_frequent = F.col("n") > float(counts.sum()) / HEAD
    head = pairs.where(is_frequent).orderBy("pair").toArrow()
    common, often = np.append(head["pair"].to_numpy(), -1), np.append(head["n"].to_numpy(), 0)

    def score(batches: Batches) -> Batches:
        model = AttentionModel(*counted.value, weights)
        for batch in batches:
            texts = [np.frombuffer(ids.as_py(), "<u2") for ids in batch.column(1)]
            for part in in_parts(texts):
                seen, targets, owner = windows([texts[k] for k in part])
                found = model.log_probabilities(seen, targets)[targets >= 0].astype(float)
                owner = np.repeat(np.arange(len(part)), [len(texts[k]) for k in part])
                pair = np.concatenate([id_pairs(texts[k]) for k in part])
                before = counts[pair // IDS]
                mix = PAIR_PART * before / (before + PAIR_HALF)
                found += np.log1p(-mix)
                # What one count of the pair adds, as a multiple of the model's part.
                gain = mix / np.maximum(before, 1) * np.exp(-found)
                at = np.searchsorted(common[:-1], pair)
                is_common = common[at] == pair
                found += np.where(is_common, np.log1p(gain * often[at]), 0)
                rest = np.flatnonzero(~is_common & (before > 0))
                number = batch.column(0).to_numpy()[part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([number, number[owner[rest]]])), pa.array(np.concatenate([np.full(len(part), -1), pair[rest]])),
                     pa.array(np.concatenate([np.bincount(owner, found, len(part)), gain[rest]]))], ["row", "pair", "value"])

    path = fresh_dir(rows.sparkSession, "scores")
    rows.select("row", "ids").mapInArrow(score, "row long, pair long, value double").write.parquet(path)
    found = rows.sparkSession.read.parquet(path)
    rare = (found.where("pair >= 0").join(pairs.where(~is_frequent), "pair")
            .select("row", F.log1p(F.col("value") * F.col("n")).alias("value")))
    return (found.where("pair < 0").select("row", "value").union(rare).groupBy("row")
            .agg((F.sum("value") / float(np.log(10))).alias("score")))


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                end_id: int = END_ID) -> DataFrame:
    """Score every whole text with a model and a baseline learned from the texts that aren't held out.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10, add-one word frequencies) and ``score`` (log10, the model).  Texts
    are lower-cased and single-spaced; NULL texts are empty and consist of the
    end only.  A NULL ``held_out`` counts as false.  Repeated rows are scored
    each.  Without any training text both scores are those of an untrained model.
    """
    spark = docs.sparkSession
    path, words_path = fresh_dir(spark, "encoded"), fresh_dir(spark, "words")
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    training = docs.where(~F.col("held_out"))
    word_counts(training, "text").write.parquet(words_path)
    words = spark.read.parquet(words_path)
    texts = training.count()
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = tokens + texts, distinct + bool(texts)
    is_frequent = F.col("n") > tokens / HEAD
    head = words.where(is_frequent).toArrow()
    frequent = dict(zip(head["word"].to_pylist(), np.log10(head["n"].to_numpy() + 1.0).tolist()))

    encoded_texts(docs, vocabulary, frequent, end_id).withColumn("row", F.monotonically_increasing_id()).write.option(
        "compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    learn = rows.where(~F.col("held_out"))
    counts = summed(learn, count_ids, IDS)
    tree = Tree(counts)
    kind = tree.kind
    pairs = summed(learn, lambda total, ids: count_pairs(total, kind[ids]), CLASSES * CLASSES)
    # Tasks of all rounds share the tree and its counted odds, a few megabytes at any size of the corpus.
    counted = spark.sparkContext.broadcast((tree, tree.step_odds(pairs.reshape(CLASSES, CLASSES))))
    weights = trained_weights(learn, counted)
    pairs_path = fresh_dir(spark, "pairs")
    pair_counts(learn).write.parquet(pairs_path)

    rare = (rows.select("row", F.explode("rare").alias("word")).join(words.where(~is_frequent), "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_base")))
    base = (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + float(np.log10(texts + 1.0))
            - F.col("n_tokens") * float(np.log10(tokens + distinct + 1.0)))
    return (rows.drop("ids", "rare").join(rare, "row", "left").join(model_scores(rows, counted, weights, counts, spark.read.parquet(pairs_path)), "row")
            .select(F.col("id").alias(id_col), "held_out", "n_tokens",
                    (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh, by the checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, tables_dir, "documents"), held_out, tokenizer_file("byte_bpe_50k.json"))
