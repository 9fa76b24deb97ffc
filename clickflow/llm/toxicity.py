"""Score texts for toxicity with a weighted finite-state grammar over clauses.

Words of a clause become classes: insults, threats, targets, negations and verbs of
reported speech.  Small transducers rewrite the classes one after another: an insult
after a negation is denied, one after a verb of speech is reported, one beside a target is
aimed, and a threat counts when it has a target.  A text's pattern is its strongest
matched clause and how many clauses match so.

Labelled documents teach two things.  A bounded sample gives the stems of insults that the
word list lacks, in any language; some of these stems only count where a text repeats them
within a short stretch, as clean texts have them now and then.  All labelled documents give each pattern its weight, the share of
toxic texts, so a single word out of its clause decides nothing.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickflow.llm.bytestrings import PUNCTUATION, WHITE_SPACE, Hasher, blocks, free_memory, freeing, utf8

#: Words of each class.  Insults are also known in the plural.
WORDS = {
    "I": """arrogant bastard bitch clown coward creep cretin degenerate dimwit disgusting dumb dumbass fool
            freak garbage idiot idiotic imbecile jerk liar loser maggot moron moronic parasite pathetic pig
            rat repulsive retard scum scumbag stupid subhuman trash ugly vermin vile worthless""",
    "T": "attack beat burn choke crush destroy hang hit hunt hurt kill murder punch shoot smash stab strangle",
    "Y": "he her him it she that them these they this those us we us you your yourself people women men everyone",
    "N": "aren don isn neither never no nobody nor not wasn weren without won hardly",
    "R": "called claimed quote quoted quotes reported said says shouted told wrote writes yelled",
}
#: Outcomes from the weakest to the strongest, with the share of toxic texts assumed before any are seen.
PATTERNS = {"-": 0.02, "denied": 0.2, "reported": 0.3, "insult": 0.7, "aimed": 0.85, "threat": 0.8}
ASSUMED_TEXTS = 2.0
THRESHOLD = 0.3
CLAUSE_ENDS = b".,;:!?\n|()"
SAMPLE_TEXTS = 20_000
STEM_BYTES = (4, 5, 6, 7, 8, 9, 10, 12)  # long words share their first syllables with many clean ones
#: A stem must be this rare in clean texts, and explain so many toxic ones that no better stem does.
STEM_PRECISION, STEM_TEXTS = 0.92, 5
#: A stem is repeated where this many words within so many have it.  Sizes of such stems are given as negative numbers.
REPEATS, REPEAT_REACH = 3, 200


class Transducer:
    """Rewrites a string of classes from left to right.

    ``opens`` is the class that starts its scope of ``reach`` words, in which
    ``rewrites`` apply.
    """

    def __init__(self, opens: str, reach: int, rewrites: dict[str, str]):
        self.opens, self.reach, self.rewrites = opens, reach, rewrites

    def __call__(self, classes: str) -> str:
        out, left = [], 0
        for c in classes:
            out.append(self.rewrites.get(c, c) if left else c)
            left = self.reach if c == self.opens else max(0, left - 1)
        return "".join(out)


def reverse(step):
    return lambda classes: step(classes[::-1])[::-1]


WHOLE_CLAUSE = 1 << 30
#: i: denied, q: reported, A: aimed, K: threat with a target
GRAMMAR = [
    Transducer("N", 3, {"I": "i", "T": "t"}),
    Transducer("R", WHOLE_CLAUSE, {"I": "q", "T": "t"}),
    Transducer("Y", 3, {"I": "A"}),
    reverse(Transducer("Y", 3, {"I": "A", "T": "K"})),
]
OUTCOMES = {"i": "denied", "q": "reported", "I": "insult", "A": "aimed", "K": "threat"}


def outcomes(classes: str) -> set[str]:
    """What a clause's word classes (. for any other word) amount to."""
    for step in GRAMMAR:
        classes = step(classes)
    return {OUTCOMES[c] for c in classes if c in OUTCOMES}


def insults() -> list[str]:
    return [x for w in WORDS["I"].split() for x in (w, w + "s")]


def stem_hashes(hasher: Hasher, sums: np.ndarray, begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """The hash of each word's first ``size`` bytes; shorter words have theirs whole."""
    return hasher.between(sums, begin, np.minimum(begin + size, end))


def repeated(place: np.ndarray, text: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """Which of these words, given by place, text and stem, stand close to enough others with their stem."""
    order, out, n = np.lexsort((place, text, stems)), np.zeros(len(stems), bool), len(stems) - REPEATS + 1
    if n > 0:
        place, text, stems = place[order], text[order], stems[order]
        last = slice(REPEATS - 1, None)
        close = (stems[:n] == stems[last]) & (text[:n] == text[last]) & (place[last] - place[:n] < REPEAT_REACH)
        for k in range(REPEATS):
            out[order[k:k + n][close]] = True
    return out


class Lexicon:
    """Finds the class of words by hash: listed words, and learned stems of insults."""

    def __init__(self, stems: dict[int, list[int]], wrong: list[int]):
        self.hasher = Hasher(separators=WHITE_SPACE + PUNCTUATION)
        words = {self.hasher.word(w): c for c in "RNYT" for w in WORDS[c].split()}
        words |= {self.hasher.word(w): "I" for w in insults()}
        words = {h: c for h, c in words.items() if h not in set(wrong)}
        self.words = np.array(sorted(words), np.uint64)
        self.classes = np.array([ord(words[h]) for h in sorted(words)], np.uint8)
        self.stems = {size: np.array(sorted(found), np.uint64) for size, found in stems.items() if found}

    def read(self, data: np.ndarray, bounds: np.ndarray) -> dict[int, str]:
        """The pattern of every text that has an insult or a threat."""
        begin, end = self.hasher.word_spans(data, bounds)
        sums = self.hasher.sums(data)
        words = self.hasher.between(sums, begin, end)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        classes = np.where(self.words[place] == words, self.classes[place], ord("."))
        text = np.searchsorted(bounds, begin, "right") - 1
        for size, found in self.stems.items():
            stems = stem_hashes(self.hasher, sums, begin, end, abs(size))
            known = np.flatnonzero(np.isin(stems, found) & (end - begin >= abs(size)))
            classes[known if size > 0 else known[repeated(known, text[known], stems[known])]] = ord("I")
        hits = np.flatnonzero((classes == ord("I")) | (classes == ord("T")))
        if not len(hits):
            return {}
        ends = np.zeros(256, bool)
        ends[list(CLAUSE_ENDS)] = True
        clause = np.searchsorted(np.flatnonzero(ends[data]), begin) + text  # grows at each clause's and text's end
        counts: dict[int, dict[str, int]] = defaultdict(lambda: dict.fromkeys(PATTERNS, 0))
        for k in np.unique(clause[hits]).tolist():
            a, b = np.searchsorted(clause, [k, k + 1])
            for outcome in outcomes(classes[a:b].tobytes().decode("ascii")):
                counts[int(text[a])][outcome] += 1
        out = {}
        for k, found in counts.items():
            strongest = [p for p in PATTERNS if found[p]]
            if strongest:
                out[k] = f"{strongest[-1]} {min(3, found[strongest[-1]])}"
        return out


def pattern(text: Column, stems: dict[int, list[int]], wrong: list[int]) -> Column:
    """The pattern of a text, such as "aimed 2"; "-" for texts without an insult or a threat, nulls and empty texts."""
    @F.pandas_udf(StringType())
    def find(texts: pd.Series) -> pd.Series:
        lexicon = Lexicon(stems, wrong)
        data, bounds = utf8(pa.array(texts, pa.string(), from_pandas=True))
        out = np.full(len(texts), "-", object)
        for first, last in blocks(bounds):
            for k, found in lexicon.read(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]).items():
                out[first + k] = found
        free_memory()
        return pd.Series(out)
    return find(text)


def held_out(doc_id: Column) -> Column:
    """Rows that no label is learned from: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def usable(labels: DataFrame) -> DataFrame:
    """One label for each id that isn't held out; null labels don't count, and any toxic one makes the id toxic."""
    return (labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))


def _parts(texts: pa.Array):
    """For blocks of texts: each word's text, and the hashes of whole words (size 0), of stems, and of repeated stems."""
    hasher = Hasher(separators=WHITE_SPACE + PUNCTUATION)
    data, bounds = utf8(texts)
    for first, last in blocks(bounds):
        part, at = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        begin, end = hasher.word_spans(part, at)
        sums, text = hasher.sums(part), np.searchsorted(at, begin, "right") - 1 + first
        yield 0, text, hasher.between(sums, begin, end)
        for size in STEM_BYTES:
            long = np.flatnonzero(end - begin >= size)
            stems = stem_hashes(hasher, sums, begin[long], end[long], size)
            yield size, text[long], stems
            again = repeated(long, text[long], stems)
            yield -size, text[long][again], stems[again]


def learn_stems(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> tuple[dict[int, list[int]], list[int]]:
    """Stems that mark toxic texts, by size in bytes, and listed insults that don't, all as hashes.

    Learned from at most ``sample_texts`` labelled documents, of which equal texts count
    once.  A stem is taken when it explains the most toxic texts that no earlier one does,
    so words that merely stand in copies of a toxic text are not.
    """
    sample = usable(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts)
    texts = (docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(sample), "doc_id")
             .groupBy(F.xxhash64("text").alias("same")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).drop("same"))
    listed = [Hasher(separators=WHITE_SPACE + PUNCTUATION).word(w) for w in insults()]

    def count(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy() > 0
            for size, text, words in _parts(batch.column("text")):
                if size == 0:
                    keep = np.isin(words, np.array(listed, np.uint64))
                    text, words = text[keep], words[keep]
                order = np.lexsort((text, words))
                text, words = text[order], words[order]
                new = np.append(True, (np.diff(text) != 0) | (words[1:] != words[:-1]))[:len(words)]
                found, which = np.unique(words[new], return_inverse=True)
                bad = np.bincount(which, toxic[text[new]], len(found)).astype(np.int64)
                n = np.bincount(which, minlength=len(found))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), size, np.int32)), pa.array(found.view(np.int64)),
                                                  pa.array(bad), pa.array(n - bad)], ["size", "stem", "toxic", "clean"])

    counts = (texts.mapInArrow(freeing(count), "size int, stem bigint, toxic bigint, clean bigint").groupBy("size", "stem")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    marked = counts.filter(f"size != 0 and toxic >= {STEM_TEXTS} and toxic >= {STEM_PRECISION} * (toxic + clean) "
                           "or size = 0 and clean >= 5 and clean > toxic").collect()
    wrong = [r.stem % 2**64 for r in marked if not r.size]
    candidates = {size: np.array(sorted(r.stem % 2**64 for r in marked if r.size == size), np.uint64) for n in STEM_BYTES for size in (n, -n)}

    def explain(batches):
        for batch in batches:
            for size, text, words in _parts(batch.column("text")):
                if size:
                    hits = np.isin(words, candidates[size])
                    found = defaultdict(set)
                    for k, w in zip(text[hits].tolist(), words[hits].view(np.int64).tolist()):
                        found[k].add(w)
                    keys = batch.column("key").take(pa.array(list(found), pa.int64()))
                    yield pa.RecordBatch.from_arrays([keys, pa.array([size] * len(found), pa.int32()),
                                                      pa.array(map(list, found.values()), pa.list_(pa.int64()))], ["key", "size", "stems"])

    explained = defaultdict(set)
    toxic_texts = texts.filter("toxic > 0").select(F.xxhash64("text").alias("key"), "text")
    for r in toxic_texts.mapInArrow(freeing(explain), "key bigint, size int, stems array<bigint>").toLocalIterator():
        for stem in r.stems:
            explained[r.size, stem % 2**64].add(r.key)
    stems: dict[int, list[int]] = defaultdict(list)
    while explained:
        size, stem = max(explained, key=lambda k: (len(explained[k]), k[0] > 0, -abs(k[0]), k[1]))
        done = explained.pop((size, stem))
        if len(done) < STEM_TEXTS:
            break
        stems[size].append(stem)
        explained = {k: left for k, v in explained.items() if (left := v - done)}
    return dict(stems), wrong


def learn_weights(patterns: DataFrame, labels: DataFrame) -> dict[str, float]:
    """The share of toxic texts for each pattern, from all labelled rows that aren't held out.

    ``patterns``: ``doc_id, pattern``.  There are sixteen patterns, so only their counts
    come to the driver.
    """
    counts = {r.pattern: (r.n, r.toxic) for r in patterns.join(usable(labels), "doc_id").groupBy("pattern")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()}
    out = {}
    for name, assumed in PATTERNS.items():
        for key in [name] if name == "-" else [f"{name} {k}" for k in (1, 2, 3)]:
            n, toxic = counts.get(key, (0, 0))
            out[key] = (toxic + ASSUMED_TEXTS * assumed) / (n + ASSUMED_TEXTS)
    return out


def score(found: Column, weights: dict[str, float]) -> Column:
    """The toxicity of a pattern, from 0 to 1."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), found)


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that score as toxic.  All columns are kept; null and empty texts stay.

    ``docs`` is read several times, so it should be a stored table.
    """
    stems = learn_stems(docs, labels)
    rows = docs.select(F.struct("*").alias("doc"), pattern(F.col("text"), *stems).alias("pattern"))
    weights = learn_weights(rows.select("doc.doc_id", "pattern"), labels)
    return rows.filter(score(F.col("pattern"), weights) < THRESHOLD).select("doc.*")
