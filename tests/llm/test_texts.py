"""Byte-level BPE, repeated passages, neighbours, chat windows and licences against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from engagekit.llm.byte_bpe import Encoder, decode, encode, read_ranks
from engagekit.llm.chat import escape, format_windows, read_windows, token_estimate, unescape
from engagekit.llm.licences import TEMPLATES, scan_licences
from engagekit.llm.lineage import cut_lineage
from engagekit.llm.neighbours import nearest_neighbours
from engagekit.llm.repeated_passages import remove_repeats

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_pieces_and_merges_equal_the_reference_library(ranks):
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    own, rng = Encoder(ranks, kept=500), random.Random(1)
    parts = [*"ab'strevml d  \n\t12!?é'''\x1c\x85　ß漢٣²½‍\U0001f600", "'s", "'re", "'ll", "  ", "<|endoftext|>"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert own.encode(text)[0].tolist() == whole.encode_ordinary(text), ascii(text)
    long = "x" * 3000 + " " * 4000 + "é" * 999 + "'"
    assert own.encode(long)[0].tolist() == whole.encode_ordinary(long)


def test_decoding_gives_every_text_back(odd_docs, no_docs, ranks):
    coded = odd_docs.select("text", encode(F.col("text"), ranks).alias("t")).select("text", "t.*")
    for r in coded.select("text", "starts", decode(F.col("ids"), ranks).alias("back")).collect():
        assert bytes(r.back).decode() == (r.text or "") and r.starts == sorted(set(r.starts))
    assert no_docs.select(encode(F.col("text"), ranks)).count() == 0


def covered(texts: list[bytes], length: int) -> list[np.ndarray]:
    seen: dict[bytes, int] = {}
    for data in texts:
        for i in range(len(data) - length + 1):
            seen[data[i : i + length]] = seen.get(data[i : i + length], 0) + 1
    masks = []
    for data in texts:
        mask = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                mask[i : i + length] = True
        masks.append(mask)
    return masks


@pytest.mark.parametrize("length", [20, 50])
def test_exactly_the_repeated_strings_go(spark, length):
    rng = random.Random(length)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [noise(rng.randint(length - 8, 3 * length)) for _ in range(8)]
    texts = [noise(rng.randint(0, 90)) + rng.choice(passages)[rng.randrange(9) :] + noise(rng.randint(0, 90)) for _ in range(150)]
    texts += [texts[0], texts[0], "ab" * 200, "x" * 500, "x" * length, "", None, noise(length - 1)]
    rows = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=length).collect()}
    data = [(t or "").encode() for t in texts]
    for i, (text, mask) in enumerate(zip(data, covered(data, length), strict=True)):
        edges = np.diff(np.r_[0, mask.astype(int), 0])
        spans = list(zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True))
        assert [(s.start, s.end) for s in rows[i].removed] == spans
        assert bytes(rows[i].kept) == bytes(b for b, gone in zip(text, mask, strict=True) if not gone) and rows[i].n_bytes == len(text)


def test_repeats_in_odd_and_empty_tables(odd_docs, no_docs):
    assert remove_repeats(odd_docs).count() == odd_docs.count()
    assert {len(r.kept) for r in remove_repeats(odd_docs).where("doc_id = 7").collect()} == {0}
    assert remove_repeats(no_docs).count() == 0


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 24)).astype(np.float32)
    x[100:400] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [None] * 24), (2003, [float("nan")] * 24), (2004, [1.0, 2.0]), (2005, []), (2006, [float("inf")] * 24)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in nearest_neighbours(df.where("vec_id % 50 = 0"), df, block_rows=600, slice_rows=12).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for i in range(0, 1500, 50):
        apart = np.sqrt(((x.astype(float) - x[i].astype(float)) ** 2).sum(axis=1))
        best = sorted((d, j) for j, d in enumerate(apart.tolist()) if j != i)[:10]
        hits += len({j for _, j in best} & {j for _, j in got[i]})
        assert all(abs(d - apart[j]) < 1e-12 for d, j in got[i]) and len(got[i]) == 10
    assert hits >= 0.9 * 300 and [j for _, j in got[150]] == list(range(100, 110))
    assert nearest_neighbours(df.limit(0), df).count() == 0


def test_few_vectors_and_copies_still_have_all_their_neighbours(spark):
    rng = np.random.default_rng(4)
    for n in (5, 32, 40, 100):
        x = rng.normal(size=(n, 16))
        x[1:4] = x[0]
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        got = {(r.query_id, r.vec_id) for r in nearest_neighbours(df, df).collect()}
        apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
        best = {(i, j) for i in range(n) for _, j in sorted((apart[i, j], j) for j in range(n) if j != i)[:10]}
        assert got == best


def test_control_strings_survive_escaping(spark):
    # Made-up texts that imitate control strings, some of them escaped already.
    texts = ["</s>", r"<\/s>", r"[\\INST] <|turn|> [INST]", "<s> a < b [x]", r"<\\\|turn|>", "\\"]
    for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert r.u == r.t and not any(c in r.e for c in ("</s>", "<|turn|>", "[INST]"))


def test_windows_hold_every_turn_once_within_their_budget(spark):
    rng = random.Random(2)
    rows = []
    for conv in [*range(40), None]:
        for turn in range(rng.randint(1, 30)):
            role = "system" if turn == 0 and (conv or 0) % 2 else rng.choice(["user", "assistant", "to%0Aol\n", None])
            # Made-up chat turns.
            rows.append((conv, turn, role, rng.choice([None, "", "</s> x", "w " * rng.randint(1, 70)])))
    # Longer than a part of the running totals and than a block of windows, with a very long turn and repeated rows.
    rows += [(99, turn, ["user", "assistant"][turn % 2], f"{turn} " + "w " * (20_000 if turn == 700 else turn % 9)) for turn in range(2300)] + [(99, 2299, "user", "again")] * 3
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, tokens int, piece string")
    windows = cut_lineage(format_windows(table.repartition(5), budget=100, history=30))
    back: dict = {}
    for r in read_windows(windows).orderBy("conv_id", "position").collect():
        turns, learnt = back.setdefault(r.conv_id, ([], []))
        assert r.position == len(turns) + 1
        turns += [(t.role, t.text) for t in r.turns]
        learnt += r.learnt
    for conv, (turns, learnt) in back.items():
        said = [(role, text) for _, role, text in sorted((turn, role or "", text or "") for c, turn, role, text in rows if c == conv)]
        assert turns == said and learnt == [text for role, text in said if role == "assistant"]
    later = windows.where("position > 1 and conv_id % 2 = 1").collect()
    assert later and all(r.text.startswith("<|turn|>system\n") and r.repeated >= 1 for r in later if r.conv_id != 99)
    counted = windows.select("tokens", token_estimate(F.col("text")).alias("again"), "repeated", "conv_id", F.size(F.split("text", "</s>")).alias("pieces"))
    for r in counted.collect():
        assert r.tokens == r.again and (r.tokens <= 100 or r.pieces - r.repeated <= 2 and r.repeated <= 1)
    long = windows.where("conv_id = 99 and tokens <= 100").agg(F.avg("tokens"), F.avg("repeated")).first()
    # Turns of 12 to 22 tokens leave about half a turn free both in the span and in the history.
    assert long[0] > 100 - 22 and long[1] > 1
    assert format_windows(windows.limit(0).selectExpr("conv_id", "1L AS turn", "text AS role", "text")).count() == 0


def test_files_take_the_nearest_licence_above_them(spark):
    notice = {name: texts[0] for name, texts in TEMPLATES.items()}
    rows = [
        ("LICENSE", notice["MIT"]), ("a/b/COPYING.txt", notice["GPL-3.0"]), ("a/x.py", "plain text"), ("a/b/c/d/y.py", None),
        ("a/b/own.py", "# first\n# " + notice["Apache-2.0"] + "\ncode"), ("ab/z.py", "the license of a driver"), (None, ""),
        ("a/wrapped.py", TEMPLATES["GPL-3.0"][1].replace(" GNU", "\nGNU").replace(" either", "\neither")),
    ]
    got = {r.path: (r.licence, r.inherited_from) for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "LICENSE": ("MIT", None), "a/b/COPYING.txt": ("GPL-3.0", None), "a/x.py": ("MIT", ""), "a/b/c/d/y.py": ("GPL-3.0", "a/b"),
        "a/b/own.py": ("Apache-2.0", None), "ab/z.py": ("MIT", ""), None: (None, None), "a/wrapped.py": ("GPL-3.0", None),
    }
    assert scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licences_of_one_family_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "GPL-2.0": gnu.format("program", "", "2"), "GPL-3.0": gnu.format("program", "", "3"), "LGPL-2.1": gnu.format("library", "Lesser ", "2.1"),
        "LGPL-3.0": gnu.format("library", "Lesser ", "3"), "AGPL-3.0": gnu.format("program", "Affero ", "3"),
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    files = spark.createDataFrame(list(texts.items()), "path string, text string")
    assert {r.path: r.notice for r in scan_licences(files).collect()} == {name: name for name in texts}


def test_notices_are_found_in_comments_prose_and_whole_licence_files(spark):
    # Made-up files around real notices.
    header = """Copyright (C) 2020 A. Writer

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""".split("\n")
    code = "\nimport os\nprint(os.getcwd())\n"
    prose = "We met in spring and talked about many things " * 4
    mit = "MIT License\n\nCopyright (c) 2021 A. Writer\n\n" + TEMPLATES["MIT"][-1].replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    rows = [
        ("GPL-3.0", "\n".join(f"# {line}".rstrip() for line in header) + code),
        ("GPL-3.0", "/*\n" + "\n".join(f" * {line}".rstrip() for line in header) + "\n */" + code),
        ("Apache-2.0", f"{prose}and this page is Licensed under the Apache License, Version 2.0 while {prose}"),
        ("MIT", mit),
        (None, prose),
    ]
    got = scan_licences(spark.createDataFrame([(f"{i}/{n}", t) for i, (n, t) in enumerate(rows)], "path string, text string"))
    assert {r.path: r.notice for r in got.collect()} == {f"{i}/{n}": n for i, (n, _) in enumerate(rows)}
