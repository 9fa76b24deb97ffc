"""Token ids of texts, encoded with a public byte-level BPE tokenizer.

Such a tokenizer first cuts a text into words and then merges bytes inside each
word, so equal words have equal ids wherever they stand.  Each distinct word is
encoded once by the ``tokenizers`` library and kept for the next texts, which makes
encoding several times faster and changes no id.  Arrow finds the distinct words of
a few MB of text at a time, so Python handles each of them once and not at every place.
A tokenizer of another kind encodes whole texts.
"""

from __future__ import annotations

import json
import os
import re
import string
import sys
import types

import numpy as np
import pyarrow as pa

from clickflow.llm.bytestrings import WHITE_SPACE, blocks, free_memory, utf8

LATIN = "A-Za-z\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u024f"
#: White space beyond ASCII, by its UTF-8 bytes as a number.
WIDE_SPACES = [int.from_bytes(chr(x).encode().ljust(3, b"\0")) for x in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
SPACE, LETTER, LATIN_LEAD, LATIN_REST, STOP, WIDE_LEAD = (1 << k for k in range(6))
CACHE_BYTES = 160 << 20
BYTES_AT_ONCE = 4 << 20
WORDS_AT_ONCE = 128
SEPARATOR = 0xFF  # a byte that UTF-8 never has


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def small_batches(batches, column: str = "text"):
    """The same rows in batches with at most a few MB of text each, so that memory doesn't follow Arrow's batch size."""
    for batch in batches:
        for first, last in blocks(utf8(batch.column(column))[1], 4 << 20):
            yield batch.slice(first, last - first)
        free_memory()


def worker_state(name: str, make):
    """An object that later tasks in the same Python worker find again."""
    store = sys.modules.setdefault("clickflow_worker_state", types.ModuleType("clickflow_worker_state"))
    if name not in vars(store):
        setattr(store, name, make())
    return getattr(store, name)


def byte_letters() -> str:
    """The character that stands for each byte in the vocabulary: itself if it is printable, or the next one from U+0100."""
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if 0x21 <= b <= 0x7E or 0xA1 <= b != 0xAD else next(others)) for b in range(256))


def byte_kinds() -> np.ndarray:
    """What each byte of UTF-8 can be, as a sum of the kinds above."""
    kinds = np.zeros(256, np.uint8)
    for kind, members in ((SPACE, WHITE_SPACE), (LETTER, string.ascii_letters.encode()), (STOP, b".,;:!?"), (WIDE_LEAD, b"\xc2\xe1\xe2\xe3"),
                          (LATIN_LEAD, range(0xC3, 0xCA)), (LATIN_REST, {*range(0x80, 0xC0)} - {*"×÷".encode()})):
        kinds[list(members)] |= kind
    return kinds


KINDS = byte_kinds()


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words begin in the UTF-8 bytes of some texts, and the end.

    The tokenizer cuts at each of these places too: at the bounds of texts, before white space,
    before the last of several white characters (and behind it, unless it is a space, which
    belongs to the next word), and between Latin letters and the punctuation after them.
    """
    kinds, cut = KINDS.take(data), np.zeros(len(data) + 1, bool)
    narrow = kinds & SPACE != 0
    white, inner = np.append(narrow, True), np.ones(len(data) + 1, bool)
    inner[bounds] = False
    wide = np.flatnonzero(kinds & WIDE_LEAD)
    if len(wide):
        size = np.where(data[wide] == 0xC2, 2, 3)
        code = sum(data.take(wide + k, mode="clip").astype(np.int64) * (k < size) << 16 - 8 * k for k in range(3))
        found = np.isin(code, WIDE_SPACES)
        wide, size = wide[found], size[found]
        for k in range(3):
            white[wide + np.minimum(k, size - 1)] = True
        last = inner[wide + size] & ~white[wide + size]
        cut[wide[last]] = cut[(wide + size)[last]] = True
    last = narrow & inner[1:] & ~white[1:]
    cut[:-1] |= last
    cut[1:] |= last & (data != 0x20)
    cut[1:-1] |= white[1:-1] & ~white[:-2]
    letter = kinds & LETTER != 0
    letter[1:] |= (kinds[1:] & LATIN_REST != 0) & (kinds[:-1] & LATIN_LEAD != 0)
    cut[1:-1] |= letter[:-1] & (kinds[1:] & STOP != 0)
    cut[bounds] = True
    return np.flatnonzero(cut)


class WordMerger:
    """Encodes words of Latin letters by the tokenizer's merges alone.

    They need no further cutting, and leaving it out takes a third of the time away.  Many
    words are merged in one call, kept apart by a byte that is part of no longer token.
    """

    def __init__(self, spec: dict):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(json.dumps(spec | {"pre_tokenizer": None, "post_processor": None, "added_tokens": []}))
        letters = byte_letters()
        self.letters = str.maketrans({chr(b): c for b, c in enumerate(letters)})
        self.separator, self.separator_id = letters[SEPARATOR], spec["model"]["vocab"][letters[SEPARATOR]]

    @staticmethod
    def fits(spec: dict) -> bool:
        model, separator = spec["model"], byte_letters()[SEPARATOR]
        return (model.get("type") == "BPE" and not any(model.get(x) for x in ("ignore_merges", "dropout", "continuing_subword_prefix", "end_of_word_suffix"))
                and [t for t in model["vocab"] if separator in t] == [separator])

    def encode(self, words: list[str]) -> list[bytes]:
        mapped = "\n".join(words).encode().decode("latin-1").translate(self.letters).split(byte_letters()[0x0A])
        groups = [self.separator.join([*mapped[i:i + WORDS_AT_ONCE], ""]) for i in range(0, len(mapped), WORDS_AT_ONCE)]
        ids = np.concatenate([np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.separator_id) * 4
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())]


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``spec`` is the tokenizer's JSON text: it travels with the task, so the file need
    not exist on executors.  Names of special tokens inside a text are ordinary text.
    """

    def __init__(self, spec: str, cache_bytes: int = CACHE_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(spec)
        cutter = json.loads(self.tokenizer.pre_tokenizer.__getstate__()) if self.tokenizer.pre_tokenizer else {}
        self.by_word = (not self.tokenizer.normalizer and cutter.get("type") == "ByteLevel"
                        and cutter.get("use_regex", True) and not cutter.get("add_prefix_space"))
        self.latin = re.compile(f" ?[{LATIN}]+")
        self.merger = WordMerger(parts) if self.by_word and WordMerger.fits(parts) else None
        # Words seen lately, and those of the time before: a word that comes again moves on, the others go.
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.size, self.cache_bytes = 0, cache_bytes

    @staticmethod
    def of_worker(spec: str) -> Encoder:
        return worker_state(f"encoder_{hash(spec)}", lambda: Encoder(spec))

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes()
                for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words: Latin ones by merges alone, most others in one call, as lines of one text."""
        if self.merger:
            is_latin = list(map(self.latin.fullmatch, words))
            latin, words = [w for w, x in zip(words, is_latin) if x], [w for w, x in zip(words, is_latin) if not x]
            if latin:
                self.known.update(zip(latin, self.merger.encode(latin)))
        lines = [w for w in words if not w.isspace()]
        spaces = [w for w in words if w.isspace()]
        self.known.update(zip(spaces, self._whole(spaces)))
        if lines:
            (line_end,) = np.frombuffer(self._whole(["\n"])[0], "<u4")
            ids = np.frombuffer(self._whole(["\n" + "\n".join(lines)])[0], "<u4")
            cuts = np.flatnonzero(ids == line_end)
            if len(cuts) != len(lines):
                raise ValueError("this tokenizer doesn't keep lines apart")
            data, ends = ids.tobytes(), [*(cuts[1:] * 4).tolist(), len(ids) * 4]
            self.known.update((w, data[a:b]) for w, a, b in zip(lines, (cuts * 4 + 4).tolist(), ends))

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        if self.size > self.cache_bytes / 2:
            self.earlier, self.known, self.size = self.known, {}, 0
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            new = [words[i] for i in missing]
            again = {w: ids for w, ids in zip(new, map(self.earlier.get, new)) if ids is not None}
            self.known.update(again)
            self._learn([w for w in new if w not in again])
            self.size += sum(map(len, new)) * 5 + 200 * len(new)
            for i, w in zip(missing, new):
                found[i] = self.known[w]
        return found

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of each text; a null is an empty text."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        if not self.by_word:
            return self._whole([t or "" for t in texts.to_pylist()])
        data, bounds = utf8(texts)
        out = []
        for first, last in blocks(bounds, BYTES_AT_ONCE):
            part, at = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
            starts = word_bounds(part, at)
            if len(starts) == 1:  # empty texts alone
                out += [b""] * (last - first)
                continue
            words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(part)).dictionary_encode()
            ids = pa.array(self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
            _, ends, joined = ids.buffers()
            ends, joined = np.frombuffer(ends, np.int64, len(ids) + 1)[np.searchsorted(starts, at)].tolist(), memoryview(joined)
            out += [bytes(joined[a:b]) for a, b in zip(ends, ends[1:])]
        return out
