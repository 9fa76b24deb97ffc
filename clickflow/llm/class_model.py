"""Score texts with a class-based bigram language model.

A word depends on the class of the word before it: the model multiplies the probability
of the word's class after that class with the probability of the word in its class.  The
classes come from exchange clustering: each word moves to the class that makes the training
text likeliest.

Clustering starts with the most frequent words one by one and all others by their endings,
on a table of fixed size.  Then sweeps over the stored table of all words move each one by
itself, whatever the size of the vocabulary.  Only the counts between classes reach Spark's
driver.  The classes of common words travel with the tasks as contexts; a less common word
stands for its ending where it is the context, and meets its own class in a join where it is
predicted.

The probability of unseen words after a class is that of words seen once.  It is shared among
as many unseen words as the counts of rare ones suggest (Chao's estimate), so that the
probabilities of all words add up to 1.

Words are handled as 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.bytestrings import Hasher, blocks, freeing, utf8
from clickflow.session import fresh_dir

END = np.uint64(1)  # the hash of the token that ends each text and stands before it
FIRST_WORDS = 512  # clustered one by one before the sweeps over all words
ENDINGS = 256
ENDING_BYTES = 3
CLASSES = 48
FIRST_SWEEPS = 12
SCANS = 2
MOVES = 3  # sweeps over all words after each scan of the texts
COMMON_WORDS = 1 << 18
UNSEEN = 0.1
SLOT_BITS = 20
SLOT_SHIFT = np.uint64(64 - SLOT_BITS)


def level() -> Column:
    """The logarithm of a word's count, in sixteenths of a doubling."""
    return F.floor(F.log2("n") * 16)


def held_out(doc_id: Column) -> Column:
    """Texts that the model doesn't learn from: a tenth of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def tokens(texts: pa.Array):
    """For blocks of texts: the first text, each text's bounds, and the words with END after each text; and their endings."""
    hasher = Hasher()
    data, bounds = utf8(texts)
    for first, last in blocks(bounds):
        part, at = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        begin, end = hasher.word_spans(part, at)
        sums, cuts = hasher.sums(part), np.searchsorted(begin, at)
        words = np.insert(hasher.between(sums, begin, end), cuts[1:], END)
        endings = hasher.between(sums, np.maximum(begin, end - ENDING_BYTES), end) % np.uint64(ENDINGS)
        yield first, cuts + np.arange(len(cuts)), words, np.insert(endings.astype(np.int64), cuts[1:], 0)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token stands in the training texts, and its ending: ``word, n, ending``."""
    def count(batches):
        for batch in batches:
            found = [(words, endings) for _, _, words, endings in tokens(batch.column(0))]
            if found:
                words, endings = (np.concatenate(x) for x in zip(*found))
                words, first, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.array(endings[first].astype(np.int32))],
                                                 ["word", "n", "ending"])

    return (docs.filter("not held_out").select("text").mapInArrow(freeing(count), "word bigint, n bigint, ending int")
            .groupBy("word").agg(F.sum("n").alias("n"), F.first("ending").alias("ending")))


@dataclass
class Vocabulary:
    """Counts and classes of the common words, and totals over all words."""

    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    items: np.ndarray  # what each word is clustered as at first
    least: float  # the level of frequency from which on words are common
    n_tokens: int
    n_words: int
    once: int
    twice: int
    classes: np.ndarray | None = None
    ending_classes: np.ndarray | None = None
    slots: np.ndarray | None = None  # made in each task: a common word for each beginning of a hash

    @staticmethod
    def of(counts: DataFrame) -> Vocabulary:
        """Take the most frequent words, as many as fit, by a histogram of the counts' logarithms."""
        sizes = {r.level: r for r in counts.groupBy(level().alias("level")).agg(F.count("*").alias("n"), F.sum("n").alias("tokens")).collect()}
        taken, least = 0, float("inf")
        for k in sorted(sizes, reverse=True):
            taken += sizes[k].n
            if taken > COMMON_WORDS:
                break
            least = k
        common = counts.filter(level() >= least).select("word", "n", "ending").toArrow()
        words, n, items = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy(), common["ending"].to_numpy().astype(np.int64)
        order = np.argsort(words)
        words, n, items = words[order], n[order], items[order]
        top = np.lexsort((words, -n, words != END))[:FIRST_WORDS]
        items[top] = ENDINGS + np.arange(len(top))
        few = {r.n: r.words for r in counts.filter("n <= 2").groupBy("n").agg(F.count("*").alias("words")).collect()}
        return Vocabulary(words, n, items, least, sum(r.tokens for r in sizes.values()), sum(r.n for r in sizes.values()), few.get(1, 0), few.get(2, 0))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word stands among the common ones, and whether it does."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        if self.slots is None:
            self.slots = np.zeros(1 << SLOT_BITS, np.int32)
            order = np.argsort(self.counts, kind="stable")  # where several words share a slot, the most frequent has it
            self.slots[self.words[order] >> SLOT_SHIFT] = order
        place = self.slots[words >> SLOT_SHIFT].astype(np.int64)
        common = self.words[place] == words
        others = np.flatnonzero(~common)
        place[others] = np.minimum(np.searchsorted(self.words, words[others]), len(self.words) - 1)
        common[others] = self.words[place[others]] == words[others]
        return place, common

    def first_items(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        place, common = self.find(words)
        return np.where(words == END, ENDINGS, endings) if not len(self.words) else np.where(common, self.items[place], endings)

    def contexts(self, place: np.ndarray, common: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The class that stands before each token; an end stands before the first."""
        classes = self.ending_classes[endings]
        classes[common] = self.classes[place[common]]
        end, known = self.find(np.array([END], np.uint64))
        return np.append(self.classes[end] if known[0] else 0, classes[:-1])


def count_neighbours(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each clustered item follows each other one in the training texts: a table of fixed size."""
    size = ENDINGS + FIRST_WORDS

    def count(batches):
        table = np.zeros(size * size, np.int64)
        for batch in batches:
            for _, _, words, endings in tokens(batch.column(0)):
                items = vocabulary.first_items(words, endings)
                table += np.bincount(np.append(ENDINGS, items[:-1]) * size + items, minlength=size * size)
        pairs = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(table[pairs])], ["pair", "n"])

    found = (docs.filter("not held_out").select("text").mapInArrow(freeing(count), "pair int, n bigint")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(size * size)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


def exchange(table: np.ndarray, classes: int = CLASSES, sweeps: int = FIRST_SWEEPS) -> np.ndarray:
    """Assign items to classes so that the class bigrams are likeliest; items begin dealt out by frequency."""
    def f(x):
        return x * np.log(np.maximum(x, 1))

    order = np.argsort(-table.sum(1), kind="stable")
    of = np.zeros(len(table), np.int64)
    of[order] = np.arange(len(table)) % classes
    member = np.eye(classes)[of]
    joint = member.T @ table @ member
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for w in order[table.sum(1)[order] + table.sum(0)[order] > 0]:
            a, own = of[w], table[w, w]
            after, before = np.bincount(of, table[w], classes), np.bincount(of, table[:, w], classes)
            joint[a] -= after
            joint[:, a] -= before
            joint[a, a] += own
            after[a] -= own
            before[a] -= own
            now = f(joint)
            rows, columns = f(joint + after) - now, f(joint + before[:, None]) - now
            gain = rows.sum(1) - rows[diagonal, diagonal] + columns.sum(0) - columns[diagonal, diagonal]
            gain += f(joint[diagonal, diagonal] + after + before + own) - now[diagonal, diagonal]
            for total, more in ((joint.sum(1), after.sum() + own), (joint.sum(0), before.sum() + own)):
                gain -= f(total + more) - f(total)
            b = int(np.argmax(gain))
            b = a if gain[b] <= gain[a] + 1e-9 else b
            after[b] += own
            before[b] += own
            joint[b] += after
            joint[:, b] += before
            joint[b, b] -= own
            moved += a != b
            of[w] = b
        if not moved:
            break
    return of


def count_contexts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """How often each word follows each class in the training texts: ``word, seen``, with a pair for each class."""
    def count(batches):
        for batch in batches:
            keys = []
            for _, _, words, endings in tokens(batch.column(0)):
                place, common = vocabulary.find(words)
                before = vocabulary.contexts(place, common, endings)
                keys.append(place[common] * CLASSES + before[common])
                rare = pa.array(words[~common].view(np.int64)), pa.array(before[~common].astype(np.int32)), pa.array(np.ones((~common).sum(), np.int64))
                yield pa.RecordBatch.from_arrays(list(rare), ["word", "context", "n"])
            if keys:
                keys, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(vocabulary.words[keys // CLASSES].view(np.int64)), pa.array((keys % CLASSES).astype(np.int32)),
                                                  pa.array(n)], ["word", "context", "n"])

    return (docs.filter("not held_out").select("text").mapInArrow(freeing(count), "word bigint, context int, n bigint")
            .groupBy("word", "context").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("seen")))


def moved(batch: pa.RecordBatch, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How often each word follows each context, and the words' classes after a sweep for each table of class counts.

    A sweep takes each word out of its class and puts it where the training text is likeliest; the others stay meanwhile.
    """
    seen, n, now = batch.column("seen"), len(batch), batch.column("class").to_numpy()
    row, pairs = np.repeat(np.arange(n), seen.value_lengths().to_numpy(zero_copy_only=False)), seen.flatten()
    follows = np.bincount(row * CLASSES + pairs.field("context").to_numpy(), pairs.field("n").to_numpy(), n * CLASSES).reshape(n, CLASSES)
    for joint in tables:
        share = joint.sum(0) / max(joint.sum(), 1) + 1e-9
        gain = follows @ (np.log(joint + share) - np.log(joint.sum(0) + 1))
        others = np.maximum(joint.T[now] - follows, 0)
        gain[np.arange(n), now] = (follows * (np.log(others + share[now][:, None]) - np.log(others.sum(1, keepdims=True) + 1))).sum(1)
        now = gain.argmax(1)
    return follows, now


def class_table(words: DataFrame, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """After these sweeps: how often each class follows each context, and how often words seen once do."""
    def count(batches):
        joint, once = np.zeros((CLASSES, CLASSES)), np.zeros(CLASSES)
        for batch in batches:
            follows, now = moved(batch, tables)
            np.add.at(joint.T, now, follows)
            once += follows[batch.column("n").to_numpy() == 1].sum(0)
        counts = np.column_stack([joint, once])
        context, of = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(context.astype(np.int32)), pa.array(of.astype(np.int32)), pa.array(counts[context, of].astype(np.int64))],
                                         ["context", "class", "n"])

    table = np.zeros((CLASSES, CLASSES + 1))
    for r in words.mapInArrow(freeing(count), "context int, class int, n bigint").groupBy("context", "class").agg(F.sum("n").alias("n")).collect():
        table[r.context, r["class"]] = r.n
    return table[:, :CLASSES], table[:, CLASSES]


def move_words(words: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """The words with their classes after these sweeps."""
    def move(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(moved(batch, tables)[1].astype(np.int32))],
                                             ["word", "n", "class"])

    return words.mapInArrow(freeing(move), "word bigint, n bigint, class int")


def cluster(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Give every training word a class: ``word, n, class``, stored; and the counts between classes.

    The vocabulary keeps the contexts of the last scan.
    """
    spark = docs.sparkSession
    of = exchange(count_neighbours(docs, vocabulary))
    vocabulary.classes, vocabulary.ending_classes = of[vocabulary.items], of[:ENDINGS]
    first = F.element_at(F.lit(of[:ENDINGS].tolist()), F.col("ending") + 1).cast("int")
    words = counts.select("word", "n", first.alias("class"))
    for scan in range(SCANS):
        if scan:
            vocabulary.classes = common_classes(words, vocabulary)
        seen, classes = fresh_dir(spark, "word-contexts"), fresh_dir(spark, "word-classes")
        words.join(count_contexts(docs, vocabulary), "word").write.parquet(seen)
        stored, tables = spark.read.parquet(seen), []
        for _ in range(MOVES):
            tables.append(class_table(stored, tables)[0])
        move_words(stored, tables).write.parquet(classes)
        words = spark.read.parquet(classes)
    return words, *class_table(stored, tables)


def common_classes(words: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The classes of the common words, in the vocabulary's order."""
    common = words.filter(level() >= vocabulary.least).select("word", "class").toArrow()
    return common["class"].to_numpy()[np.argsort(common["word"].to_numpy().view(np.uint64))].astype(np.int64)


class ClassModel:
    """Probabilities as base-10 logarithms: ``step`` from a context to a word of a class but for the word's own count."""

    def __init__(self, vocabulary: Vocabulary, words: DataFrame, joint: np.ndarray, once: np.ndarray):
        self.vocabulary = v = vocabulary
        self.of = common_classes(words, v)
        self.discount = v.once / (v.once + 2 * v.twice) if v.twice else 0.5
        size = np.zeros(CLASSES)
        for r in words.groupBy("class").agg(F.sum(F.col("n") - self.discount).alias("size")).collect():
            size[r["class"]] = r.size
        share = joint.sum(0) / max(joint.sum(), 1)
        follows = (joint + share) / (joint.sum(1, keepdims=True) + 1)
        unseen = (once + (v.once + UNSEEN) / (v.n_tokens + 2 * UNSEEN)) / (joint.sum(1) + 1)
        tiny = np.finfo(float).tiny
        self.step = np.log10(np.maximum(follows * (1 - unseen[:, None]), tiny)) - np.log10(np.where(size > 0, size, 1))
        self.n_unseen = max(1.0, v.once * (v.once - 1) / (2 * (v.twice + 1)))
        self.unseen = np.log10(unseen / self.n_unseen)

    def score(self, texts: pa.Array):
        """For blocks of texts: per-text sums over common words, and the other words with their contexts."""
        v = self.vocabulary
        for first, cuts, words, endings in tokens(texts):
            place, common = v.find(words)
            before = v.contexts(place, common, endings)
            parts, found = np.zeros((3, len(words))), place[common]
            if len(found):
                parts[0, common] = self.step[before[common], self.of[found]] + np.log10(v.counts[found] - self.discount)
                parts[1, common] = np.log10(v.counts[found] + 0.1)
            parts[1] -= np.log10(v.n_tokens + 0.1 * (v.n_words + 1))
            parts[2] = common
            sums = np.add.reduceat(parts, cuts[:-1], axis=1)
            rare = np.flatnonzero(~common)
            yield first, np.diff(cuts), sums, np.searchsorted(cuts, rare, "right") - 1, words[rare], before[rare]


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the texts that aren't held out and score all of them.

    ``score`` is the model's log10 probability of a text and its end, ``base_score`` that of
    word frequencies alone.  Null texts are empty, and only their end is scored; repeated
    rows count as often as they occur.  ``docs`` is read several times, so it should be a
    stored table.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    paths = [fresh_dir(spark, name) for name in ("word-counts", "scored-texts")]
    count_words(docs).write.parquet(paths[0])
    counts = spark.read.parquet(paths[0])
    vocabulary = Vocabulary.of(counts)
    classes, joint, once = cluster(docs, counts, vocabulary)
    model = ClassModel(vocabulary, classes, joint, once)

    def score(batches):
        for batch in batches:
            row = batch.column("row")
            for first, n_tokens, sums, text, words, before in model.score(batch.column("text")):
                here = batch.slice(first, len(n_tokens))
                none = pa.nulls(len(n_tokens), pa.int64()), pa.nulls(len(n_tokens), pa.int32())
                names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "word", "context"]
                yield pa.RecordBatch.from_arrays([
                    here.column("row"), here.column("doc_id"), here.column("held_out"), pa.array(n_tokens), pa.array(sums[2].astype(np.int64)),
                    pa.array(sums[1]), pa.array(sums[0]), *none], names)
                m = len(words)
                yield pa.RecordBatch.from_arrays([
                    row.take(pa.array(text + first)), pa.nulls(m, pa.int64()), pa.nulls(m, pa.bool_()), *[pa.nulls(m, pa.int64())] * 2,
                    *[pa.nulls(m, pa.float64())] * 2, pa.array(words.view(np.int64)), pa.array(before.astype(np.int32))], names)

    (docs.withColumn("row", F.monotonically_increasing_id())
     .mapInArrow(freeing(score), "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, "
                        "score double, word bigint, context int").write.parquet(paths[1]))
    scored = spark.read.parquet(paths[1])
    steps = spark.createDataFrame([(a, b, float(model.step[a, b])) for a in range(CLASSES) for b in range(CLASSES)], "context int, class int, step double")
    unseen = F.element_at(F.lit(model.unseen.tolist()), F.col("context") + 1)
    rare = (scored.filter("word is not null").select("row", "word", "context")
            .join(classes.filter(level() < vocabulary.least).select("word", "n", "class"), "word", "left")
            .join(F.broadcast(steps), ["context", "class"], "left"))
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_base"),
        F.sum(F.coalesce(F.col("step") + F.log10(F.col("n") - model.discount), unseen)).alias("rare_score"))
    total = {c: F.col(c) + F.coalesce(more, F.lit(0)) for c, more in (("n_known", "rare_known"), ("base_score", "rare_base"), ("score", "rare_score"))}
    return (scored.filter("word is null").join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens", total["n_known"].alias("n_known"), F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
                    total["base_score"].alias("base_score"), total["score"].alias("score")))
