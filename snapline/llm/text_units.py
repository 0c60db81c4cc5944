"""Cut texts where byte-level BPE never merges, and reuse results per unit.

The pre-tokenizer of byte-level BPE starts a new piece at every space that a
visible character follows. Text cut before such spaces can therefore be encoded
unit by unit, and the concatenated results equal the encoding of the whole.
Natural text repeats its units, so each worker encodes a unit once.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof

import numpy as np

# A space is a cut when the next character is surely not white space: visible
# ASCII, or a letter or mark between U+00A1 and U+167F. Other spaces are left
# inside a unit, which is always correct. So are those before "<", with which
# special strings begin: white space before a special string stays together.
CUT = re.compile(r" (?=[!-;=-~¡-ᙿ])")

# Marks the unit at the start of a text, which has no space before it. No other
# unit can start with a line feed.
_FIRST = "\n"


def split_units(text: str, cut: re.Pattern = CUT) -> list[str]:
    """Keys of the text's units, in order; ``unit_text`` gives each one's text."""
    keys = cut.split(text)
    keys[0] = _FIRST + keys[0]
    return keys


def unit_text(key: str) -> str:
    return key[1:] if key[:1] == _FIRST else " " + key


class UnitCache:
    """Values of units, made in batches when first met.

    At most about ``limit_mb`` of values are kept between batches, so memory
    stays bounded however many different units the data has. ``text_of`` turns
    a unit's key into its text.
    """

    def __init__(self, make: Callable[[list[str]], Iterable], limit_mb: int = 80, text_of: Callable[[str], str] = unit_text):
        self._make, self._text_of = make, text_of
        self._limit, self._size, self._values = limit_mb * 1_000_000, 0, {}

    def values(self, batch: list[list[str]]) -> Iterator[list]:
        """For each list of keys in ``batch``, the list of their values."""
        known = self._values
        missing = list({key for keys in batch for key in keys if key not in known})
        if missing and self._size > self._limit:
            known.clear()
            self._size = 0
            missing = list({key for keys in batch for key in keys})
        if missing:
            made = list(self._make(list(map(self._text_of, missing))))
            known.update(zip(missing, made, strict=True))
            # Each entry also takes about 100 bytes of the dictionary.
            self._size += sum(map(getsizeof, missing)) + sum(map(getsizeof, made)) + 100 * len(made)
        get = known.__getitem__
        for keys in batch:
            yield list(map(get, keys))


_KEPT: dict[tuple, object] = {}


def kept(key: tuple, make: Callable[[], object]):
    """What ``make`` returns for ``key``, kept by this Python worker from task to task.

    Only the latest one is kept: a worker that turns to other work frees the
    memory that its caches took.
    """
    if key not in _KEPT:
        release_kept()
        # Caches hold no cycles, and collections would scan them again and again.
        gc.set_threshold(200_000)
        _KEPT[key] = make()
    return _KEPT[key]


def release_kept() -> None:
    """Free what this Python worker keeps; work that keeps nothing itself calls this first."""
    if _KEPT:
        _KEPT.clear()
        gc.collect()


def text_groups(texts: Iterable[str | None], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts (null: empty) in groups of about ``chars`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def read_tokenizer(path: str) -> dict:
    """The tokenizer file's content, after checking that units may be encoded alone."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    pre = spec["pre_tokenizer"] or {}
    if pre.get("type") != "ByteLevel" or not pre.get("use_regex", True) or pre.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    if any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError(f"{path} has added tokens that take in white space")
    # A space (in the vocabulary: U+0120) ends a longer token only where white space merges.
    merged_spaces = any((m if isinstance(m, list) else m.split(" "))[1].endswith("\u0120") for m in spec["model"]["merges"])
    if merged_spaces and any(t["content"][:1] != "<" for t in spec["added_tokens"]):
        raise ValueError(f"{path} merges spaces and has added tokens that do not begin with '<'")
    return spec


def load_tokenizer(path: str):
    """The ``tokenizers`` library's tokenizer, single-threaded, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    read_tokenizer(path)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoder(tokenizer) -> Callable[[list[str]], Iterator[bytes]]:
    """Encodes units to little-endian 32-bit ids.

    The library is much faster on a few hundred characters than on single words.
    Units whose only white space is the space they begin with are therefore
    encoded in groups and told apart by the tokens that begin with a space.
    """
    letters = tokenizer.get_vocab(with_added_tokens=True)
    begins = np.zeros(max(letters.values()) + 1, dtype=bool)
    begins[[i for token, i in letters.items() if token[0] == "\u0120"]] = True

    def encode_all(texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), 20_000):
            for e in tokenizer.encode_batch_fast(texts[start : start + 20_000], add_special_tokens=False):
                yield array("I", e.ids).tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(texts)
        words, others = [], []
        for i, text in enumerate(texts):
            (words if text[:1] == " " and len(text) < 100 and len(text.split()) == 1 == text.count(" ") and not text[-1].isspace() else others).append(i)
        groups = [words[i : i + 100] for i in range(0, len(words), 100)]
        for group, ids in zip(groups, encode_all(["".join([texts[i] for i in g]) for g in groups]), strict=True):
            cuts = np.flatnonzero(begins[np.frombuffer(ids, "<u4")]).tolist()
            if len(cuts) != len(group):
                others += group
                continue
            for i, a, b in zip(group, cuts, [*cuts[1:], len(ids) // 4], strict=True):
                out[i] = ids[4 * a : 4 * b]
        for i, ids in zip(others, encode_all([texts[i] for i in others]), strict=True):
            out[i] = ids
        return out

    return encode


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
