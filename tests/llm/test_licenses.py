"""License notices planted in made-up texts, whole, changed and absent."""

import random

from tessera.llm.licenses import NOTICES, find_notices, license_notices, templates
from tessera.llm.words import LETTERS_AND_DIGITS, split_words


def test_planted_notices_are_found():
    known, rng = templates(NOTICES), random.Random(9)
    for length in (0, 3, 50, 700, 40_000):
        for name, wording in NOTICES:
            before, after = ([f"w{rng.randrange(500)}" for _ in range(rng.randint(0, length))] for _ in range(2))
            found = find_notices(" ".join([*before, wording.upper(), *after]), known)
            size = len(split_words(wording, LETTERS_AND_DIGITS))
            assert {"license": name, "start": len(before), "end": len(before) + size, "contained": 1.0} in found
            assert find_notices(" ".join(before + after), known) == []


def test_changed_notices():
    known = templates(NOTICES)
    wording = next(text for name, text in NOTICES if name == "BSD")
    assert [f["license"] for f in find_notices(wording.replace("are met", "hold"), known)] == ["BSD"]
    assert find_notices(wording.replace("source", "this").replace("permitted", "allowed"), known) == []
    assert len(find_notices(f"{wording} {'word ' * 100} {wording}", known)) == 2


def test_related_licenses_are_told_apart():
    known = templates(NOTICES)
    notice = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    texts = {
        "GPL-2.0": notice.format("program", "General", "2"),
        "GPL-3.0": notice.format("program", "General", "3"),
        "LGPL-2.1": notice.format("library", "Lesser General", "2.1"),
        "LGPL-3.0": notice.format("library", "Lesser General", "3"),
        "AGPL-3.0": notice.format("program", "Affero General", "3"),
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    for name, text in texts.items():
        assert [f["license"] for f in find_notices(text, known)] == [name]
    assert [f["license"] for f in find_notices(" ".join(texts.values()), known)] == list(texts)
    assert find_notices(notice.format("program", "General", "9"), known) == []


def test_odd_rows(spark):
    frame = spark.createDataFrame([(None,), ("",), ("MIT",), ("released under the mit license",)], "text string")
    found = [r[0] for r in frame.select(license_notices("text")).collect()]
    assert [len(f) for f in found] == [0, 0, 0, 1]
    assert frame.select(license_notices("text", [])).distinct().collect() == [([],)]
