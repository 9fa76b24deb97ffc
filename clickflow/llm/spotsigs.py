"""Document fingerprints from the content words that follow common words.

Every common word ("the", "der", "une", ...) is an anchor.  An anchor and the next two
content words after it form a signature, and the set of signatures is the fingerprint.
Tables, lists and other languages have few of these common words, so the beginning of a
text and one content word in four, chosen by its hash, are anchors too.  Fingerprints are compared by Jaccard likeness; set
lengths alone bound it, so pairs whose lengths differ too much are not compared.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.bytestrings import PUNCTUATION, WHITE_SPACE, Hasher, blocks, freeing, mixed, utf8

#: Common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be but by for from had has have he her his i if in is it its not of on or
she so that the their them then there they this to was we were what which who will with you
aber als am an auch auf aus bei das dem den der des die durch ein eine einem einen einer er es
für hat ich im ist man mit nach nicht noch nur oder sich sie sind so über um und von vor war
was wie wir wird zu zum zur
au aux avec ce ces cette comme dans de des du elle en est et eux il ils je la le les leur lui
mais ne nous ont ou où par pas plus pour qu que qui sa se ses son sont sur un une vous
al como con del el ella en entre era es esta este fue ha hay la las lo los más no nos o para
pero por que se sin sobre su sus también un una y ya
""".split()
CHAIN = 2


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """The sorted 32-bit signatures of each text.

    A null or empty text has none.  Where all words are common, they count as content;
    a text without any word has one signature, of its bytes.
    """
    hasher = Hasher(separators=WHITE_SPACE + PUNCTUATION)
    anchors = np.array(sorted(hasher.word(w) for w in set(ANCHORS)), np.uint64)
    data, bounds = utf8(texts)
    out: list[np.ndarray] = []
    for first, last in blocks(bounds):
        part, at = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        words, cuts = hasher.words(part, at)
        owner = np.repeat(np.arange(last - first), np.diff(cuts))
        common = anchors[np.minimum(np.searchsorted(anchors, words), len(anchors) - 1)] == words
        common &= (np.bincount(owner[~common], minlength=last - first) > 0)[owner]
        content, content_owner = words[~common], owner[~common]
        ends = np.cumsum(np.bincount(content_owner, minlength=last - first))
        anchor_at = np.flatnonzero(common | (words % np.uint64(4) == 0))
        # the content word that follows each anchor; texts' beginnings are anchors too
        follows = np.concatenate([np.cumsum(~common)[anchor_at], np.append(0, ends[:-1])])
        whose = np.concatenate([owner[anchor_at], np.arange(last - first)])
        signature = np.concatenate([words[anchor_at], np.ones(last - first, np.uint64)])
        keep = follows < ends[whose]
        follows, whose, signature = follows[keep], whose[keep], signature[keep]
        for k in range(CHAIN):
            there = follows + k < ends[whose]
            word = np.where(there, content[np.minimum(follows + k, len(content) - 1)], np.uint64(0)) if len(content) else 0
            signature = mixed(signature * np.uint64(0x9E3779B97F4A7C15) + word)
        wordless = np.flatnonzero((np.diff(cuts) == 0) & (np.diff(at) > 0))
        whole = hasher.between(hasher.sums(part), at[wordless], at[wordless + 1])
        keys = np.unique(np.concatenate([whose, wordless]).astype(np.uint64) << np.uint64(32)
                         | np.concatenate([signature, whole]) >> np.uint64(32))
        split = np.searchsorted(keys, np.arange(last - first + 1, dtype=np.uint64) << np.uint64(32))
        short = keys.astype("<u4")
        out += [short[a:b] for a, b in zip(split, split[1:])]
    return out


def to_text(signatures: np.ndarray) -> str:
    return base64.b64encode(signatures.tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets, or 0 where their lengths rule ``least`` out; 1 for two empty sets."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Each document with the text of the next one in descending order of ``doc_id``; after the last comes the first.

    Columns: ``doc_id, text, next_text``.  Rows go to ranges of ids, and the document
    after each range's last one is copied there, so no task needs more than its range.
    Null ids come last; equal ids are in order of their texts; nulls become empty texts.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-2**63)).alias("at"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.agg(F.percentile_approx("at", [(k + 1) / parts for k in range(parts)], 100 * parts).alias("cuts"),
                     F.max("at").alias("last")).first()
    cuts = np.array(sorted({*(found.cuts or []), found.last if found.last is not None else 0}), np.int64)

    def deal(batches):
        for batch in batches:
            at = batch.column("at").to_numpy()
            part = np.searchsorted(cuts, at)
            copied = np.flatnonzero(cuts[part] == at)
            source = np.concatenate([np.arange(len(at)), copied])
            part = np.concatenate([part, (part[copied] + 1) % len(cuts)])
            out = batch.take(pa.array(source))
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(part.astype(np.int32)), pa.array(np.arange(len(source)) >= len(at))],
                [*out.schema.names, "part", "copied"])

    def follow(batches):
        waiting = None
        for batch in batches:
            ids, texts, found = [], [], []
            for doc_id, text, copied in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "copied"))):
                if waiting is not None:
                    ids.append(waiting[0])
                    texts.append(waiting[1])
                    found.append(text)
                waiting = None if copied else (doc_id, text)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(found, pa.string())],
                                             ["doc_id", "text", "next_text"])

    dealt = rows.mapInArrow(freeing(deal), "doc_id bigint, at bigint, text string, part int, copied boolean")
    return (dealt.repartitionById(len(cuts), "part").sortWithinPartitions("part", "copied", F.desc("at"), "text")
            .mapInArrow(freeing(follow), "doc_id bigint, text string, next_text string"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited copy, whose last third is the beginning of the next document.

    ``near_edited`` and ``near_next`` are the likeness of a document's fingerprint to
    that of its edited copy and of the next document.
    """
    def compare(batches):
        for batch in batches:
            texts, following = batch.column("text").to_pylist(), batch.column("next_text").to_pylist()
            edited = [t[:len(t) - len(t) // 3] + f[:len(t) // 3] for t, f in zip(texts, following)]
            own, changed, after = (fingerprints(x) for x in (batch.column("text"), pa.array(edited, pa.string()), batch.column("next_text")))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array(map(to_text, own), pa.string()), pa.array(map(to_text, changed), pa.string()),
                pa.array(map(likeness, own, changed), pa.float64()), pa.array(map(likeness, own, after), pa.float64()),
            ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next_text(docs).mapInArrow(freeing(compare), "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                                    "edited_fingerprint string, near_edited double, near_next double")
