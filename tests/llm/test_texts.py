"""Near copies, toxicity, licences and packing; all texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from settlestar.llm import licenses, packing, shingles, toxicity
from settlestar.llm.near_copies import near_copies
from settlestar.llm.sampling import samples
from settlestar.llm.shingles import mix

DOCS = "doc_id long, text string, id int, kept string, _text string"
WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ana", "elo", "iru", "oma", "uti", "este", "ondo")]


def prose(seed, n=200):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in rows], DOCS).repartition(3)


def groups(df):
    return {r["doc_id"]: r["group_id"] for r in df.collect()}


def test_near_copies_are_grouped_and_others_left_alone(spark):
    text = prose(1)
    near = text.split()
    near[100] = "changed"
    half = " ".join(text.split()[:100]) + " " + prose(2, 100)
    rows = [(1, text), (2, text), (3, " ".join(near)), (4, half), (5, prose(3)), (6, None), (7, None), (8, ""), (9, "  \n"), (10, "two words"), (11, "Two  words!")]
    rows += [(5, prose(3)), (20, prose(4, 40_000)), (21, prose(4, 40_000) + " end")]
    got = groups(near_copies(table(spark, rows)))
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 10, 20: 20, 21: 20}


def hashed(text):
    return next(shingles.words(pa.array([text]))).tolist()


def test_words_of_all_scripts():
    assert hashed("Don’t — “STOP”, ÉTÉ à\u00a0Ürümqi…") == hashed("don't stop été à ürümqi")
    assert len(hashed("don't stop été à ürümqi")) == 6
    assert hashed("今天天气很好。我们去公园!") == [h for c in "今天天气很好我们去公园" for h in hashed(c)]
    assert hashed("Tokyo東京 2024年") == hashed("tokyo 東 京 2024 年")
    assert hashed("𠀀a") == hashed("𠀀 a") and hashed("Привет, МИР") == hashed("привет мир")
    texts = ["", None, "été", "x", "東京", "a b", "—", "é"]
    assert [w.tolist() for w in shingles.words(pa.array(texts))] == [hashed(t) if t else [] for t in texts]


def test_long_texts_are_cut_between_words(monkeypatch):
    texts = ["naïve words and others " * 30, "東京は大きい" * 60, "a東 " * 100]
    whole = [hashed(t) for t in texts]
    monkeypatch.setattr(shingles, "SEGMENT", 100)
    assert [hashed(t) for t in texts] == whole


def test_chinese_near_copies_are_grouped(spark):
    rng = random.Random(9)
    text = "".join(rng.choice("天地人山水火木金土日月星云风雨雪花草树鸟鱼虫马牛羊门户车船米") for _ in range(300))
    other = "".join(rng.sample(text, 300))
    rows = [(1, text), (2, text[:150] + "新" + text[151:]), (3, f"{text[:100]}。{text[100:]}"), (4, other)]
    got = {r["doc_id"]: r["group_id"] for r in near_copies(table(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4}


def test_nearly_all_similar_pairs_are_found(spark):
    """Against all pairs of weighted shingle sets, computed plainly."""
    rng, rows = random.Random(5), []
    for base in range(90):
        words = prose(base, 120).split()
        for _ in range(4):
            copy = list(words)
            for k in rng.sample(range(120), rng.randrange(0, 5)):
                copy[k] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    group = {r["doc_id"]: r["group_id"] for r in near_copies(table(spark, rows)).collect()}
    sets = [Counter(tuple(t.split()[k : k + 5]) for k in range(116)) for _, t in rows]
    alike = [(a, b) for a in range(len(rows)) for b in range(a) if (both := (sets[a] & sets[b]).total()) and both / (sets[a] | sets[b]).total() >= 0.82]
    assert len(alike) > 100 and sum(group[a] == group[b] for a, b in alike) >= 0.9 * len(alike)


def test_a_large_group_of_near_copies_is_one(spark):
    base, rows = prose(5).split(), []
    for i in range(700):
        own = list(base)
        own[i % 200] = f"own{i}"
        rows.append((i, " ".join(own)))
    assert set(groups(near_copies(table(spark, rows))).values()) == {0}
    assert near_copies(table(spark, [])).count() == 0


def test_samples_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    keys = mix(np.arange(1, 301, dtype=np.uint64))
    a, b = rng.uniform(0.5, 3, 300), rng.uniform(0.5, 3, 300)
    same = (samples(keys, a, 4000) == samples(keys, b, 4000)).mean()
    assert same == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_the_chain_learns_words_it_is_shown(spark):
    rows = [(i, prose(i, 40) + (" vile scum" if i % 4 == 0 else "") + (" zzz ###" if i % 3 == 0 else "")) for i in range(900)]
    docs = table(spark, [*rows, (2000, None), (2001, "")])
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 4 == 0)) for i in range(600)] + [(5000, 1, 1), (None, 1, 0)], "doc_id long, poor int, toxic int")
    models = toxicity.fit_chain(docs, labels, ["poor", "toxic"])
    got = {r["doc_id"]: r["p_toxic"] for r in toxicity.score(docs, models, ["p_poor", "p_toxic"]).collect()}
    unseen = range(600, 900)
    assert np.mean([(got[i] > 0.5) == (i % 4 == 0) for i in unseen]) > 0.97
    assert got[2000] == got[2001] < 0.5


def test_without_labels_nothing_is_judged(spark):
    docs = table(spark, [(1, "text")])
    models = toxicity.fit_chain(docs, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    assert [tuple(r) for r in toxicity.score(docs, models, ["p"]).collect()] == [(1, None)]


def test_licences_are_found_where_they_stand(spark):
    notice = licenses.TEMPLATES[3][1]
    varied = notice.replace("free of charge", "at no charge")
    text = f"{prose(1)}. {varied} {prose(2)}. Licensed under the Apache License, Version 2.0."
    rows = [(1, text), (2, "The driver asked for a license plate and copyright law."), (3, None), (4, ""), (5, prose(3))]
    got = sorted(licenses.find_licenses(table(spark, rows)).collect(), key=lambda r: r["start"])
    assert [(r["doc_id"], r["license"]) for r in got] == [(1, "MIT"), (1, "Apache-2.0")]
    assert text[got[0]["start"] : got[0]["end"]].startswith("Permission is hereby granted")
    assert 0 < got[0]["differences"] < 5 and got[1]["differences"] == 0


def test_short_notices_beside_long_licences_are_found():
    known = tuple(licenses.TEMPLATES)
    mit, bsd = licenses.TEMPLATES[3][1], next(t for name, t in known if name == "BSD-3-Clause")
    text = f"{prose(1, 30)}. Licensed under CC BY 4.0. {mit} Licensed under the Apache License, Version 2.0. {bsd} Released under the MIT License."
    got = licenses.scan(text, known)
    assert [r["license"] for r in got] == ["CC-BY-4.0", "MIT", "Apache-2.0", "BSD-3-Clause", "MIT"]
    assert {r["differences"] for r in got} == {0} and text[got[1]["start"] :].startswith(mit[:-1])


def test_common_short_forms_are_found():
    texts = {
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: LGPL-3.0": ["LGPL-3.0"],
        "The MIT License (MIT)": ["MIT"],
        "Licensed under the GPLv3": ["GPL-3.0"],
        "Available under the terms of the MIT License (see below), or licensed under the Apache License, Version 2.0": ["Apache-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    }
    assert {t: [r["license"] for r in licenses.scan(t, tuple(licenses.TEMPLATES))] for t in texts} == texts


def test_nothing_is_found_without_compression(monkeypatch):
    text = f"{prose(1)}. {licenses.TEMPLATES[3][1]}"
    assert [r["license"] for r in licenses.scan(text, tuple(licenses.TEMPLATES))] == ["MIT"]
    monkeypatch.setattr(licenses._Template, "saving", lambda *_: 0)
    assert licenses.scan(text, tuple(licenses.TEMPLATES)) == []


def test_near_relatives_are_told_apart():
    known = tuple(licenses.TEMPLATES)
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = next(t for name, t in known if name == "BSD-3-Clause" and "endorse" in t)
    clause = bsd[bsd.index("Neither") : bsd.index("THIS SOFTWARE")]
    texts = {
        gnu.format("program", "General Public", "2"): ["GPL-2.0"],
        gnu.format("program", "General Public", "3"): ["GPL-3.0"],
        gnu.format("library", "Lesser General Public", "2.1"): ["LGPL-2.1"],
        gnu.format("program", "Affero General Public", "3"): ["AGPL-3.0"],
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND-4.0"],
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": ["CC-BY-3.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Licensed under the GNU General Public License, version 3.0.": ["GPL-3.0"],
        "Licensed under the GNU General Public License v3.7.": [],
        "Released under the Made-up License.": [],
        "Licensed under the MIT-0 License.": [],
        bsd: ["BSD-3-Clause"],
        bsd.replace(clause, ""): ["BSD-2-Clause"],
        bsd.replace("met: ", "met: 1. ").replace("disclaimer. ", "disclaimer. 2. ").replace(clause, "3. " + clause): ["BSD-3-Clause"],
    }
    assert {t: [r["license"] for r in licenses.scan(t, known)] for t in texts} == texts


def test_ids_are_those_of_the_tokenizer_file(spark):
    folder = os.environ["TOKENIZER_DIR"]
    known = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = [prose(1, 3000), "", None, "It's 12,345.67\t\n\n  x y 　 z\u0085", "Ärger über naïve café 東京 🙂👩‍👩‍👧", "a<|endoftext|>b <|endoftext|>", "x" * 5000]
    pieces = packing.tokenise(table(spark, list(enumerate(texts))), folder).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in own] == list(range(0, len(ids), packing.LENGTH)) and {r["doc_tokens"] for r in own} == {len(ids)}


def test_sequences_are_gapless_and_full(spark):
    rng = random.Random(1)
    lengths = [(i, 0, rng.choice([1, 30, 300, 700, 1024]), zlib.crc32(b"%d" % i)) for i in range(3000)]
    pieces = spark.createDataFrame([*lengths, lengths[0]], "doc_id long, start long, length long, offset long")
    got = packing.pack(pieces, group=1000).collect()
    assert len(got) == 3001
    bins = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert r["offset"] == bins.get(r["sequence_id"], 0)
        bins[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(bins.values()) <= 1024
    assert sum(bins.values()) > 0.9 * 1024 * len(bins)
    assert packing.pack(pieces.limit(0)).count() == 0
