"""The training-data operators against plain Python, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickflow.llm import (class_model, decontamination, licences, line_runs, near_duplicates, packing, repeated_bytes, spotsigs,
                           token_planes, toxicity)
from clickflow.llm.bytestrings import Hasher
from clickflow.llm.tokens import Encoder, default_tokenizer
from clickflow.session import fresh_dir

SCHEMA = "doc_id bigint, text string, row string, pattern int"


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "and", "of", "river", "stone", "cloud", "é" * 3, "Tree,", "light.", "wind\n"]) + str(rng.randrange(40))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Null and repeated ids, null, empty, blank and long texts, copies and near copies."""
    base = made_up(1, 300)
    return [(1, base), (2, base), (3, base.replace("stone1", "Xstone1", 1)), (4, None), (5, ""), (6, " \n "), (7, made_up(2, 4000)),
            (8, "word"), (9, made_up(3, 120) + "\n" + base), (None, made_up(4, 50)), (None, made_up(4, 50)), (10, made_up(5, 80)), (10, made_up(5, 80)),
            (11, "ab" * 700), (12, "You may not <|endoftext|> \x1c  x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    path = fresh_dir(spark, "documents")
    spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text):
    from tokenizers import Tokenizer

    tool = Tokenizer.from_file(default_tokenizer())
    tool.encode_special_tokens = True
    return tool.encode(text or "", add_special_tokens=False).ids + [2]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_encode_as_whole_texts_do(rows):
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    texts = [t or "" for _, t in rows] + ["a  b", "\n\n x\t\ty", "don't.Stop's", "...!? 12ab ½ x²y", " ", "  z"]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [ids_of(t)[:-1] for t in texts]


def test_all_kinds_of_words_encode_as_whole_texts_do():
    """Letters of several scripts, letters that stand for bytes in the vocabulary, and words that come again when the cache is full."""
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = Encoder(file.read(), cache_bytes=4000)
    texts = ["naïve Ünï ǅ ȀȁɏÿĀ ª º × ÷ don't I'm we'LL Ａ́ éa x\u00ada", "", " ", "'", " a", "<|endoftext|> ÿÿ ÿ", "Ā Ċ Ġ ĠĠ", "слово 語 word", "ab" * 900]
    texts += [made_up(k, 200) for k in range(600)] + texts
    assert encoder.merger and encoder.encode(texts) == encoder._whole(texts)


def test_white_space_and_punctuation_of_any_kind_encode_as_in_whole_texts():
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    signs = [*" \n\t'.,!aSé×÷ɏ語。½\x00\x1c\x85\xa0\u1680\u2003\u200b\u2029\u202f\u205f\u3000", "  ", "'s"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(20_000)]
    assert encoder.encode(texts) == encoder._whole(texts)


def test_words_of_a_column_are_looked_up_once(monkeypatch):
    """Looking up every occurrence took more time than encoding new words."""
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    asked, look_up = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda words: asked.extend(words) or look_up(words))
    texts = [None, "", *["river stone, river stone"] * 500, None]
    assert encoder.encode(pa.array(texts)) == encoder._whole([t or "" for t in texts])
    assert sorted(asked) == [" river", " stone", ",", "river"]
    assert encoder.encode(pa.array([None, ""])) == [b"", b""] and encoder.encode([]) == []


def test_packing_is_gapless_and_whole(docs, rows, nothing):
    found = packing.pack_documents(docs, default_tokenizer(), length=64, with_ids=True).collect()
    assert sorted(crc(r.ids) for r in found) == sorted(r.ids_crc32 for r in found)
    assert sum(r.length for r in found) == sum(len(ids_of(t)) for _, t in rows)
    by_sequence = {}
    for r in found:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        assert [a for a, _ in sorted(pieces)] == np.cumsum([0, *(n for _, n in sorted(pieces))])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 64
    assert packing.pack_documents(nothing, default_tokenizer()).count() == 0


@pytest.mark.parametrize("planes", [4, 32])
def test_token_planes_round_trip(spark, docs, rows, planes):
    path = fresh_dir(spark, "planes")
    token_planes.write_token_planes(docs, path, default_tokenizer(), planes)
    found = sorted(token_planes.read_token_planes(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert sorted(map(tuple, (r.ids for r in found))) == sorted(tuple(ids_of(t)) for _, t in rows)


def test_fingerprints_follow_the_text(docs, rows, nothing):
    found = spotsigs.compare_with_edited(docs).collect()
    order = sorted(((i if i is not None else -2**63, t or "") for i, t in rows), key=lambda x: (-x[0], x[1]))
    texts = [t for _, t in order]
    edited = [t[:len(t) - len(t) // 3] + f[:len(t) // 3] for t, f in zip(texts, texts[1:] + texts[:1])]
    assert sorted(r.edited_sha256 for r in found) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in edited)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].fingerprint == by_id[2].fingerprint != by_id[7].fingerprint
    assert by_id[7].near_edited > by_id[7].near_next
    assert spotsigs.compare_with_edited(nothing).count() == 0


def test_near_duplicates_match_all_pairs(docs, rows):
    numbered = docs.drop("row").withColumn("row", near_duplicates.F.monotonically_increasing_id())
    found = near_duplicates.duplicate_groups(numbered, 3, 85).collect()
    sets = {}
    for r in numbered.collect():
        w = re.findall(r"[^ \t-\r]+", (r.text or "").lower())
        sets[r.row] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {k: {k} for k in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    ids = {r.row: r.doc_id for r in found}
    for r in found:
        assert r.n_shingles == len(sets[r.row])
        assert r.component_id == min((ids[k] for k in group[r.row] if ids[k] is not None), default=None)
    assert sum(r.kept for r in found) == len({id(g) for g in group.values()})
    assert near_duplicates.remove_near_duplicates(docs).columns == docs.columns


def test_shingles_with_close_hashes_stay_apart():
    # the hashes of these two words differ in their last 20 bits only
    (found,) = near_duplicates.shingle_sets(near_duplicates.pa.array(["14577785 12576196 14577785", None, "12576196"]), 1)
    assert found[2].tolist() == [0, 2, 2, 3] and found[1][2] in found[1][:2]


def test_repeated_bytes_match_every_window(docs, rows):
    window, places = 60, {}
    texts = [(t or "").encode() for _, t in rows]
    for t in texts:
        for k in range(len(t) - window + 1):
            places[t[k:k + window]] = places.get(t[k:k + window], 0) + 1
    wanted = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - window + 1):
            if places[t[k:k + window]] > 1:
                gone[k:k + window] = True
        wanted.append((len(t), np.frombuffer(t, np.uint8)[~gone].tobytes()))
    for limit in (repeated_bytes.RUNS_PER_TASK, 1):
        repeated_bytes.RUNS_PER_TASK, before = limit, repeated_bytes.RUNS_PER_TASK
        try:
            found = repeated_bytes.remove_repeated_bytes(docs, window).collect()
        finally:
            repeated_bytes.RUNS_PER_TASK = before
        assert sorted((r.n_bytes, bytes(r.kept)) for r in found) == sorted(wanted)


def test_later_line_runs_go(spark):
    run = "one two three four\nfive six seven\neight nine ten eleven"
    docs = spark.createDataFrame([(1, f"a b\n{run}\nc"), (2, f"{run}\nown words here"), (3, run), (4, None), (5, ""), (6, "a b")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_lines(docs).collect()}
    assert found == {1: f"a b\n{run}\nc", 2: "own words here", 4: None, 5: "", 6: "a b"}


def test_short_last_lines_of_copies_go(spark):
    whole = "one two three four five six seven eight nine ten eleven\ntwelve thirteen\n\nthe end."
    docs = spark.createDataFrame([(1, whole), (2, whole), (3, f"before\n{whole}\nafter"), (4, "the end.")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_lines(docs).collect()}
    assert found == {1: whole, 3: "before\nafter", 4: "the end."}


def test_line_runs_cover_every_repeated_run(spark):
    rng = random.Random(5)
    lines = [" ".join(f"w{k}x{j}" for j in range(n)) for k, n in enumerate([0, 1, 2, 3, 5, 8, 11, 14])]
    texts = [[f"own {k}", *(rng.choice(lines) for _ in range(rng.randrange(3, 14)))] for k in range(60)]
    first, wanted = {}, {}
    for k, text in enumerate([x for x in t if x] for t in texts):
        gone = set()
        for i in range(len(text)):
            for j in range(i + 1, len(text) + 1):
                if sum(len(x.split()) for x in text[i:j]) >= 10 and first.setdefault(tuple(text[i:j]), (k, i)) != (k, i):
                    gone.update(range(i, j))
        wanted[k] = [x for i, x in enumerate(text) if i not in gone]
    docs = spark.createDataFrame([(k, "\n".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [x for x in r.text.split("\n") if x] for r in line_runs.remove_repeated_lines(docs).collect()}
    assert found == {k: v for k, v in wanted.items() if v}


def test_benchmark_passages_with_edits(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma"
    changed = item.replace("delta", "DELTA!").replace("kappa", "other")
    docs = spark.createDataFrame([(1, f"before {changed} after"), (2, "alpha beta gamma"), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    (found,) = decontamination.find_passages(docs, items).collect()
    assert (found.doc_id, found.item_id, found.n_edits, found.passage) == (1, 7, 1, changed)
    assert sorted(r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()) == [2, 3, 4]
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == 4
    assert decontamination.find_passages(docs.limit(0), items).count() == 0


def test_benchmark_passages_match_a_plain_search(spark):
    """Short and long items, equal items, items that share pieces, null ids, repeated rows and clashing columns."""
    rng = random.Random(11)
    words = [f"w{k}" for k in range(60)]
    items = [(k, " ".join(rng.choices(words, k=n))) for k, n in enumerate([1, 3, 6, 11, 12, 13, 24, 40, 80])]
    items += [(20, items[6][1]), (21, items[7][1] + " " + items[8][1]), (None, items[5][1]), items[4]]
    docs = []
    for k in range(60):
        text = rng.choices(words, k=rng.randrange(80))
        for _ in range(rng.randrange(3)):
            copied = rng.choice(items)[1].split()
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(copied))
                copied[at:at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
                copied = copied or ["w0"]
            text += copied + rng.choices(words, k=5)
        docs.append((k if k % 9 else None, " ".join(text), k, "x"))
    docs.append(docs[1])

    def has(text: str, item: str) -> bool:
        pattern, text = item.split(), text.split()
        budget = len(pattern) // min(6, len(pattern)) - 1
        return bool(text) and min(decontamination.distances(pattern, text)) <= budget

    table = spark.createDataFrame(docs, "doc_id long, text string, row int, item string")
    found = decontamination.find_passages(table, spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, row int"))
    rows = found.collect()
    wanted = {(d[0], i) for d in docs for i, item in items if has(d[1], item)}
    assert {(r.doc_id, r.item_id) for r in rows} == wanted
    twice = [r for r in rows if r.doc_id == 1]
    assert len(twice) % 2 == 0
    texts = dict(items)
    for r in rows:
        assert decontamination.distances(texts[r.item_id].split(), r.passage.split())[-1] == r.n_edits
    left = decontamination.remove_contaminated(table, spark.createDataFrame(items, "item_id long, text string"))
    assert left.columns == table.columns
    assert sorted(r.row for r in left.collect()) == sorted(d[2] for d in docs if not any(has(d[1], item) for _, item in items))


def test_words_built_to_clash_stay_apart(spark):
    """Made-up words whose hashes are equal modulo 2^64 for every base."""
    a = "".join("ab"[k.bit_count() % 2] for k in range(4096))
    b = a.translate(str.maketrans("ab", "ba"))
    assert Hasher().word(a) != Hasher().word(b)
    rest = " " + made_up(9, 12).replace("\n", "")
    path = fresh_dir(spark, "clashing")
    spark.createDataFrame([(1, a + rest), (2, b + rest)], "doc_id long, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    assert line_runs.remove_repeated_lines(docs).count() == 2
    path = fresh_dir(spark, "clashing")
    spark.createDataFrame([(1, a), (2, b)], "doc_id long, text string").write.parquet(path)
    assert near_duplicates.remove_near_duplicates(spark.read.parquet(path)).count() == 2


def test_edit_distance_ends():
    def plain(p, t):
        row, out = list(range(len(p) + 1)), []
        for c in t:
            new = [0]
            for k, x in enumerate(p):
                new.append(min(row[k] + (x != c), row[k + 1] + 1, new[k] + 1))
            row = new
            out.append(row[-1])
        return out

    rng = random.Random(3)
    for _ in range(100):
        p, t = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (9, 30))
        assert decontamination.distances(p, t) == plain(p, t)


def test_toxicity_grammar_and_learned_stems(spark):
    assert toxicity.outcomes(".YI") == {"aimed"} and toxicity.outcomes("N.I") == {"denied"}
    assert toxicity.outcomes("R..I") == {"reported"} and toxicity.outcomes("TY") == {"threat"} and toxicity.outcomes("T.") == set()
    # made-up insults in a made-up language
    docs = spark.createDataFrame([(k, f"{made_up(k, 30)} {'zorgl' + str(k) if k % 3 == 0 else 'plain'} end") for k in range(300)] + [(900, None), (901, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    left = {r.doc_id for r in toxicity.remove_toxic(docs, labels).collect()}
    assert left == {k for k in range(300) if k % 3} | {900, 901}


def test_repeated_stems_mark_toxic_texts(spark):
    """A made-up insult that clean texts have once each, or far apart, and toxic ones three times."""
    def text(k: int) -> str:
        words = made_up(k, 60).split()
        for n in range(3 if k % 3 == 0 else 1):
            words.insert(7 * n, f"zorgl{'abcdefghij'[(k + n) % 10]}.")
        return " ".join(words)

    far = " ".join(f"zorglx {made_up(k, 300)}" for k in range(5))
    docs = spark.createDataFrame([(k, text(k)) for k in range(300)] + [(900, far), (901, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    assert {r.doc_id for r in toxicity.remove_toxic(docs, labels).collect()} == {k for k in range(300) if k % 3} | {900, 901}


def test_licence_rules(spark):
    docs = spark.createDataFrame([(1, "x.\nReleased under the MIT License.\ny"), (2, None), (3, "Permission is granted."),
                                  (4, " ".join(t for n, t in licences.SENTENCES if n.startswith("bsd-")))], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licences.find_licences(docs).collect()} == {1: ["MIT"], 2: [], 3: [], 4: ["BSD-2-Clause", "BSD-3-Clause"]}


#: Licence notices as they are usually wrapped, with the licences that they state.
NOTICES = [
    (["Apache-2.0"], """Copyright 2020 A. Writer

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""),
    (["MIT"], """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY."""),
    (["GPL-3.0"], """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""),
    (["BSD-2-Clause", "BSD-3-Clause"], """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    (["CC-BY-4.0"], "This work is licensed under a Creative Commons\nAttribution 4.0 International License."),
    (["CC-BY-SA-4.0"], "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."),
    (["CC-BY-NC-4.0"], "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License."),
]


def test_wrapped_licence_notices(spark):
    notices = NOTICES + [(names, "# " + text.replace("\n", "\n# ")) for names, text in NOTICES]
    notices += [([], "It isn't licensed under CC BY 4.0."), ([], "Licensed under CC BY 4.0 or not.")]
    docs = spark.createDataFrame([(k, f"Some words\n\n{text}\n\nMore words") for k, (_, text) in enumerate(notices)], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licences.find_licences(docs).collect()} == {k: names for k, (names, _) in enumerate(notices)}


def test_every_licence_rule_can_match(spark):
    texts = dict(licences.SENTENCES)
    docs = spark.createDataFrame([(k, "\n".join(texts[i] for i in ids)) for k, (_, ids) in enumerate(licences.RULES)]
                                 + [(100 + k, text) for k, (_, text) in enumerate(licences.SENTENCES)], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.find_licences(docs).collect()}
    assert all(name in found[k].licences for k, (name, _) in enumerate(licences.RULES))
    assert all(found[100 + k].sentence_ids == [name] for k, (name, _) in enumerate(licences.SENTENCES))


def test_language_model_beats_word_counts(docs, small_dir, spark):
    assert class_model.score_texts(docs.select("doc_id", "text")).count() == docs.count()
    found = class_model.score_texts(spark.read.parquet(f"{small_dir}/documents.parquet")).filter("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert found["sum(score)"] > found["sum(base_score)"]


def test_sliding_minimum():
    x = np.random.default_rng(1).integers(0, 99, 50).astype(np.uint64)
    assert repeated_bytes.sliding_minimum(x, 7).tolist() == [min(x[k:k + 7]) for k in range(44)]
    assert len(repeated_bytes.spans([{"start": 0, "stop": 3}, {"start": 4, "stop": 9}], 5)) == 1


def test_class_probabilities_add_up_and_scores_match_a_plain_model(spark):
    training = [i for i in range(60) if zlib.crc32(str(i).encode()) % 10]
    texts = ["the cat sat on the mat", "a dog sat on a rug", "the dog ran", "cat and dog", "", None, "x" * 5000 + " once"]
    rows = [(i, texts[k % len(texts)]) for k, i in enumerate(training)] + [(None, "the rug ran")]
    path = fresh_dir(spark, "small-corpus")
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", class_model.held_out(F.col("doc_id"))).write.parquet(path)
    docs = spark.read.parquet(path)
    counts = class_model.count_words(docs).cache()
    vocabulary = class_model.Vocabulary.of(counts)
    words, joint, once = class_model.cluster(docs, counts, vocabulary)
    model = class_model.ClassModel(vocabulary, words, joint, once)
    assert joint.sum() == vocabulary.n_tokens and once.sum() == vocabulary.once
    found = {r.word % 2**64: r for r in words.collect()}
    assert len(found) == counts.count() == len({w for _, t in rows for w in (t or "").split()}) + 1

    def chance(word, context):
        if word not in found:
            return 10 ** model.unseen[context]
        return 10 ** model.step[context, found[word]["class"]] * (found[word].n - model.discount)

    for context in range(class_model.CLASSES):
        total = sum(chance(w, context) for w in found) + model.n_unseen * 10 ** model.unseen[context]
        assert total == pytest.approx(1), context

    hasher, contexts = Hasher(), dict(zip(vocabulary.words.tolist(), vocabulary.classes.tolist()))
    text, end = "the dog sat on a rug", int(class_model.END)
    expected, before = 0.0, contexts[end]
    for word in [hasher.word(w) for w in text.split()] + [end]:
        expected, before = expected + math.log10(chance(word, before)), contexts[word]
    _, _, sums, _, rare, _ = next(model.score(pa.array([text])))
    assert not len(rare) and sums[0, 0] == pytest.approx(expected)


def test_language_model_takes_empty_tables_and_rare_words(spark, monkeypatch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert class_model.score_texts(empty).count() == 0
    rows = [(i, f"word{i % 7} and word{i % 5} new{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r.doc_id: r for r in class_model.score_texts(docs).collect()}
    monkeypatch.setattr(class_model, "COMMON_WORDS", 0)  # all words meet their counts in the join
    joined = {r.doc_id: r for r in class_model.score_texts(docs).collect()}
    assert len(joined) == 40 and all(joined[i].n_known == whole[i].n_known for i in whole)
    assert all(joined[i].base_score == pytest.approx(whole[i].base_score) and -100 < joined[i].score < 0 for i in whole)
