"""License notices in documents.

Notices are short next to the texts that hold them, so windows are compared, not
documents. A text is cut into blocks of word shingles about as long as a template,
and each two neighbouring blocks are a window: a notice never leaves one. Windows
and templates have MinHash signatures whose bands are single hashes. A window with
at least a fifth of all shingles in common with a template shares one of the 40
bands with a probability of 0.9998. A retrieved template counts as found where a
stretch of the text holds the required part of its shingles and names the same
license and version. Of overlapping notices the one with most shingles is kept.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.words import LETTERS_AND_DIGITS, hash_words, mix, shingle_hashes, split_words

SHINGLE_WORDS = 5
BANDS = 40
#: Required share of a template's shingles, in percent.
CONTAINED = 80
_SEEDS = np.random.default_rng(40).integers(0, 1 << 63, (BANDS, 1)).astype(np.uint64)
_SHINGLES_AT_ONCE = 1 << 15
#: Words that tell licenses of otherwise equal wording apart.
_TELLING = {b"lesser", b"library", b"affero"}

_GNU = [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]
_CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
_FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"

#: Wording of common license notices.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1."),
    *[(name, f"This work is licensed under the GNU {kind} Public License, version {v}.") for name, kind, v in _GNU],
    *[(name, f"{_FREE} {kind} Public License as published by the Free Software Foundation, either version {v} of the "
             "License") for name, kind, v in _GNU],
    *[(name, f"{_FREE} {kind} Public License version {v} as published by the Free Software Foundation")
      for name, kind, v in _GNU],
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted"),
    *[(f"CC-{code}-{v}", f"Licensed under CC {code} {v}.") for code, _ in _CREATIVE_COMMONS for v in ("3.0", "4.0")],
    *[(f"CC-{code}-{v}", f"This work is licensed under a Creative Commons {title} {v} {rest}.")
      for code, title in _CREATIVE_COMMONS
      for v, rest in (("3.0", "Unported License"), ("4.0", "International License"))],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

_FOUND = pa.list_(pa.struct([
    ("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("contained", pa.float64()),
]))


@dataclass
class Template:
    license: str
    shingles: np.ndarray
    order: np.ndarray
    signature: np.ndarray
    telling: set[bytes]
    versions: set[tuple[bytes, ...]]


@dataclass
class Templates:
    """Templates by the length of their blocks, the next power of two, and the shingles of all."""

    by_block: dict[int, list[Template]]
    shingles: np.ndarray


def _shingles(words: list[bytes]) -> np.ndarray:
    return shingle_hashes(hash_words(words), SHINGLE_WORDS)


def _versions(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """The numbers in a text, as 2.1 or v2.1, without zeros at their end."""
    found, number = set(), []
    for word in [*words, b""]:
        digits = word.removeprefix(b"v")
        if digits.isdigit():
            number.append(digits)
        elif number:
            while len(number) > 1 and number[-1] == b"0":
                number.pop()
            found.add(tuple(number))
            number = []
    return found


def templates(notices: Iterable[tuple[str, str]]) -> Templates:
    """Templates of (license, wording) pairs. Notices without words are ignored."""
    found: dict[int, list[Template]] = {}
    for name, text in notices:
        words = split_words(text, LETTERS_AND_DIGITS)
        shingles, order = np.unique(_shingles(words), return_index=True)
        if len(shingles):
            signature = mix(shingles ^ _SEEDS).min(axis=1, keepdims=True)
            block = 1 << (len(_shingles(words)) - 1).bit_length()
            template = Template(name, shingles, order, signature, _TELLING & set(words), _versions(words))
            found.setdefault(block, []).append(template)
    return Templates(found, np.unique([s for group in found.values() for t in group for s in t.shingles]))


def find_notices(text: str | None, known: Templates) -> list[dict]:
    """License, first and last word (exclusive) and contained share of each notice in a text."""
    words = split_words(text, LETTERS_AND_DIGITS)
    shingles = _shingles(words)
    found = []
    for template, block in _retrieved(shingles, known):
        at = np.flatnonzero(np.isin(shingles, template.shingles))
        order = template.order[np.searchsorted(template.shingles, shingles[at])]
        # Shingles further apart than a block belong to different notices, and mostly so do those that start over.
        apart = np.diff(at) > block
        for whole, cuts in enumerate((apart | (np.diff(order) <= 0), apart)):
            for run in np.split(at, np.flatnonzero(cuts) + 1):
                if 100 * len(run) < CONTAINED * len(template.shingles) or not len(run):
                    continue
                shared, first, end = len(np.unique(shingles[run])), int(run[0]), int(run[-1]) + SHINGLE_WORDS
                contained = shared / len(template.shingles)
                if 100 * shared >= CONTAINED * len(template.shingles) and _same_license(template, words, first, end):
                    found.append((whole, -shared, -contained, first, end, template.license))
    # The best of overlapping notices, those in order first. Kept ones do not overlap: only neighbours need a look.
    kept: list[tuple[int, int, str, float]] = []
    for _, _, contained, first, end, name in sorted(found):
        place = bisect(kept, (first,))
        if (place == 0 or kept[place - 1][1] <= first) and (place == len(kept) or end <= kept[place][0]):
            kept.insert(place, (first, end, name, -contained))
    return [{"license": name, "start": first, "end": end, "contained": c} for first, end, name, c in kept]


def _same_license(template: Template, words: list[bytes], first: int, end: int) -> bool:
    """Whether a stretch of a text has the telling words and the versions of a template, and no other telling words."""
    after = end
    while after < len(words) and words[after].isdigit():
        after += 1
    stretch = words[first:after]
    return _TELLING & set(stretch) == template.telling and template.versions <= _versions(stretch)


def _retrieved(shingles: np.ndarray, known: Templates) -> list[tuple[Template, int]]:
    """Templates that share a band with any window of a text, with their block length."""
    # Equal bands come from equal shingles, so most texts need no signatures.
    if not np.isin(shingles, known.shingles).any():
        return []
    overlap = 2 * max(known.by_block)
    found: dict[int, tuple[Template, int]] = {}
    for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
        part = shingles[start : start + _SHINGLES_AT_ONCE + overlap]
        hashed = mix(part ^ _SEEDS)
        for block, group in known.by_block.items():
            blocks = np.minimum.reduceat(hashed, np.arange(0, len(part), block), axis=1)
            windows = np.minimum(blocks[:, :-1], blocks[:, 1:]) if blocks.shape[1] > 1 else blocks
            found.update((id(t), (t, block)) for t in group if (windows == t.signature).any())
    return list(found.values())


def license_notices(text: str, notices: Iterable[tuple[str, str]] = NOTICES) -> Column:
    """All license notices in a text column: an array of license, start, end, contained.

    Positions count words. Null and empty texts have no notices. ``notices`` are
    (license, wording) pairs, a list kept by people; it is sent to every task.
    """
    known = templates(notices)

    @F.arrow_udf("array<struct<license: string, start: long, end: long, contained: double>>")
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([find_notices(t.as_py(), known) for t in texts], _FOUND)

    return scanned(F.col(text))
