"""Exact tokenizer output at corpus speed: each distinct word is encoded once per worker.

A tokenizer cuts text into words before it merges pieces inside them, and
corpora repeat their words. Both encoders here cut texts at places where the
tokenizer always cuts too, look the parts up in a bounded memo and send only
unseen parts to the library. Texts that may hold a special token's string go
to the library whole.
"""

from __future__ import annotations

import ctypes
import functools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Parts remembered per worker process; beyond this, older ones are forgotten.
MEMO_PARTS = 400_000
#: Characters of text cut into parts at a time, and parts sent to the library at a time.
GROUP_CHARS = 1 << 21
CALL_PARTS = 8192

#: Unicode white space, as the tokenizers' patterns understand it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _load(path: str):
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        text = f.read()
    return Tokenizer.from_str(text), json.loads(text)


def _encoded(tokenizer, texts: list[str]):
    """Encodings one after the other; they are large, so only some exist at a time."""
    for i in range(0, len(texts), CALL_PARTS):
        yield from tokenizer.encode_batch_fast(texts[i:i + CALL_PARTS], add_special_tokens=False)


class TokenCounter:
    """Token counts of whole texts for a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer, spec = _load(path)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        pre = spec["pre_tokenizer"] or {}
        self.by_part = (spec["normalizer"] is None and pre.get("type") == "ByteLevel"
                        and pre.get("use_regex", True) and not pre.get("add_prefix_space"))
        self.memo: dict[str, int] = {}

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in _encoded(self.tokenizer, texts)]

    def count(self, texts: list[str]) -> list[int]:
        out = [0] * len(texts)
        group: list[tuple[int, list[str]]] = []
        chars = 0
        for i, text in enumerate(texts):
            if not self.by_part or any(s in text for s in self.specials):
                out[i] = self._lengths([text])[0]
                continue
            group.append((i, _PARTS.findall(text)))
            chars += len(text)
            if chars >= GROUP_CHARS:
                self._count_parts(group, out)
                group, chars = [], 0
        self._count_parts(group, out)
        return out

    def _count_parts(self, group: list[tuple[int, list[str]]], out: list[int]) -> None:
        if len(self.memo) > MEMO_PARTS:
            self.memo.clear()
        new = list(set().union(*(parts for _, parts in group)).difference(self.memo))
        self.memo.update(zip(new, self._lengths(new)))
        known = self.memo.__getitem__
        for i, parts in group:
            out[i] = sum(map(known, parts))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[i], starts[i] + 1, ... for lengths[i] steps each, joined."""
    total = int(lengths.sum())
    ends = np.cumsum(lengths)
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


class WordEncoder:
    """Token ids of whole texts for a tokenizer that drops white space and lower-cases."""

    def __init__(self, path: str):
        self.tokenizer, spec = _load(path)
        self.vocab_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        self.by_word = any(s["type"] == "Lowercase" for s in steps) and "\\s" in json.dumps(spec["pre_tokenizer"])
        self.lists = _LetterWords(spec) if self.by_word and spec["model"].get("end_of_word_suffix") else None
        self.words, self.word_ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32) for e in _encoded(self.tokenizer, texts)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text; null counts as empty."""
        texts = texts.fill_null("")
        whole = pc.match_substring(texts, "<|") if self.by_word else pa.array(np.ones(len(texts), bool))
        ids, lengths = self._by_words(pc.if_else(whole, pa.scalar("", texts.type), texts))
        places = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(places):
            extra = self._ids([texts[int(i)].as_py() for i in places])
            at = (np.cumsum(lengths) - lengths)[places]
            ids = np.insert(ids, np.repeat(at, [len(x) for x in extra]), np.concatenate(extra))
            lengths[places] = [len(x) for x in extra]
        return ids, lengths

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Lower case and a space between a letter and closing marks change no
        # token: the tokenizer lower-cases too and always cuts there. It joins
        # letters with their marks before that, and some joined letters exist in
        # lower case only, so texts with marks on capitals keep their case.
        marked = pc.match_substring_regex(texts, r"[A-Z]\pM")
        plain = pc.replace_substring_regex(
            pc.if_else(marked, texts, pc.ascii_lower(texts)), r"([a-zà-öø-ÿ])([!-&(-/:-@]+)(\s|$)", r"\1 \2 ")
        split = pc.ascii_split_whitespace(plain)
        places = self._places(split.flatten().cast(pa.string()))
        found = self.word_ids.take(places)
        _, offsets, data = found.buffers()
        upto = np.frombuffer(offsets, np.int64, len(found) + 1) // 4 if len(found) else np.zeros(1, np.int64)
        ids = np.frombuffer(data, np.uint32, int(upto[-1])) if upto[-1] else np.zeros(0, np.uint32)
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        return ids, np.diff(upto[bounds])

    def _places(self, words: pa.Array) -> pa.Array:
        """Where the memo holds each word; words that it lacks are encoded first."""
        if len(self.words) > MEMO_PARTS:
            recent = pc.is_in(self.words, value_set=words)
            self.words, self.word_ids = self.words.filter(recent), self.word_ids.filter(recent)
        places = pc.index_in(words, value_set=self.words)
        if not places.null_count:
            return places
        unseen = words.filter(places.is_null())
        new = unseen.unique()
        letters = pc.match_substring_regex(new, "^[a-zß-öø-ÿ]+$") if self.lists else pa.array(np.zeros(len(new), bool))
        plain, other = new.filter(letters), new.filter(pc.invert(letters))
        ids = [self.lists.encode(plain)] if len(plain) else []
        ids.append(pa.array([x.tobytes() for x in self._ids(other.to_pylist())], pa.large_binary()))
        new = pa.concat_arrays([plain, other])
        added = pc.add(pc.index_in(unseen, value_set=new), pa.scalar(len(self.words), pa.int32()))
        self.words = pa.concat_arrays([self.words, new])
        self.word_ids = pa.concat_arrays([self.word_ids, *ids])
        return pc.replace_with_mask(places, places.is_null(), added)


class _LetterWords:
    """Encode many lower-case words in one call.

    Such words pass the tokenizer's normaliser unchanged and are never cut, so
    both steps are left out; the end-of-word suffix tells where each word ends.
    """

    def __init__(self, spec: dict):
        from tokenizers import Tokenizer

        suffix = spec["model"]["end_of_word_suffix"]
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.tokenizer = Tokenizer.from_str(json.dumps(spec | {
            "normalizer": None, "post_processor": None, "added_tokens": [],
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, byte_level]}}))
        vocab = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocab.values()) + 1, bool)
        self.last[[i for token, i in vocab.items() if token.endswith(suffix)]] = True

    def encode(self, words: pa.Array) -> pa.Array:
        """The ids of each word as bytes."""
        lines = [" ".join(words[i:i + CALL_PARTS].to_pylist()) for i in range(0, len(words), CALL_PARTS)]
        ids = np.concatenate([np.array(self.tokenizer.encode_batch_fast([x], add_special_tokens=False)[0].ids, np.uint32)
                              for x in lines])
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the tokenizer does not mark the end of each word")
        offsets = np.concatenate(([0], ends)).astype(np.int64) * 4
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


def release_memory() -> None:
    """Give freed memory back to the system; worker processes live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20):
    """Cut a batch so that each part holds about `most` bytes of `column` (one row at least)."""
    size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(size) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
