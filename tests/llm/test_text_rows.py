"""Operators that look at one text at a time, against plain Python, the
tokeniser libraries, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from marquee.llm import byte_pair, license_scan, personal_data, quality, token_files, toxicity, vector_links
from tests.llm import brute
from tests.llm.conftest import in_order, plain


def test_byte_pair_ids_are_those_of_the_library(documents):
    import tiktoken
    rows, frame = documents(1)
    ranks = byte_pair.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_pair.SPLIT, mergeable_ranks=byte_pair.Merges(ranks).ranks, special_tokens={})
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    assert plain(byte_pair.decode(byte_pair.encode(frame, ranks), ranks)) == in_order(want)


def test_byte_pair_merges_of_random_pieces():
    import tiktoken
    merges = byte_pair.Merges(byte_pair.read_ranks())
    library = tiktoken.Encoding("own", pat_str=byte_pair.SPLIT, mergeable_ranks=merges.ranks, special_tokens={})
    rnd = random.Random(2)
    texts = ["".join(rnd.choice(["a", "ed", "an", " ", "\n", "é", "1", "'s", "th", " ", "　"]) for _ in range(rnd.randint(0, 40)))
             for _ in range(3000)]
    ids, count = merges.encode([t.encode() for t in texts])
    assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])] == [library.encode_ordinary(t) for t in texts]


def test_token_files_hold_the_library_ids_in_order(documents, scratch):
    rows, frame = documents(2)
    definition = token_files.read_definition()
    tokenizer = token_files.PieceTokenizer(definition).tokenizer
    files = token_files.write_token_files(frame, f"{scratch}/ids", definition)
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        want.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert plain(token_files.read_token_files(files)) == in_order(want)


def _luhn(digits):
    return sum(int(c) if k % 2 == 0 else 2 * int(c) - 9 * (int(c) > 4) for k, c in enumerate(reversed(digits))) % 10 == 0


BASE = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and _luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
]


def test_personal_data_spans(spark):
    # Invented numbers and addresses, glued together at random.
    rnd = random.Random(3)
    parts = ["a", "é", "😀", "@", ".", "-", " ", "1", "4", "255", "+1", "(", "b.c", "4337166598464399", "42.144.35.254", "00012.3.4.5",
             " DE89370400440532013000 "]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 30))) for _ in range(800)]
    texts += [None, "1" * 20000, "a@b" + ".c" * 9000, "x" * 9000 + "@ b@c.d_e@f.g"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.personal_data_report(personal_data.find_personal_data(frame)).collect():
        text, counts, spans = texts[row.doc_id] or "", [], []
        for kind, pattern, check in BASE:
            found = [m for m in re.finditer(pattern, text) if check(m[0], re.sub("[^0-9]", "", m[0]))]
            counts.append(len(found))
            spans += [f"{kind}:{m.start()}:{m.end()}" for m in found]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_masks_keep_other_columns_and_text(spark):
    # An invented address and account number.
    rows = [(1, "write to a.b@example.org now", "x"), (2, None, "y"), (3, "IBAN DE89370400440532013000.", None)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, findings string"))
    assert plain(masked) == in_order([(1, "write to [email] now", "x"), (2, None, "y"), (3, "IBAN [iban].", None)])


def test_licence_phrases(documents):
    rows, _ = documents(1)
    rows = [*rows, (900, "The MIT License. the mit-license, mit\nLICENSE"), (901, "GNU General Public License, Apache License 2.0"),
            (902, "mit licenses; general public"), (903, "Licensed under CC BY-NC 4.0."), (903, "Licensed under CC BY-NC 4.0.")]
    _, frame = documents(rows=rows)
    want = []
    for doc_id, text in rows:
        words = brute.WORD.findall(brute.lower(text))
        places = [(k, label) for label, phrase in license_scan.NAMES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        want.append((doc_id, len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                     ",".join(sorted({label for _, label in places}))))
    found = license_scan.scan_licenses(frame)
    assert plain(found.drop("labels", "score")) == in_order(want)
    assert {r.labels for r in found.where("doc_id = 903").collect()} == {"cc-by-nc"}


def test_vectors_are_linked_as_by_all_products(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[k % 40] + rng.normal(size=16) * 0.08 * (k % 5)).astype(np.float32).tolist() for k in range(400)]
    rows = [(k, v, k % 40 % 3) for k, v in enumerate(vectors)]
    rows += [(1000, vectors[0], 0), (1001, vectors[0], None), (1002, None, 1), (1003, [0.0] * 16, 1), (1004, [float("nan")] * 16, 1), (1005, [], 1)]
    got = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = [r for r in rows if r[0] <= 1000]
    unit = np.array([r[1] for r in usable], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    part = np.array([r[0] for r in usable])
    for _ in usable:
        part = np.minimum(part, np.where(near, part, 10 ** 6).min(1))
    assert len(got) == len(rows) and near.sum() > 400
    assert [(got[r[0]].n_links, got[r[0]].component_id) for r in usable] == list(zip(near.sum(1).tolist(), part.tolist()))
    assert all(got[k].n_links == 0 and got[k].kept for k in range(1001, 1006))


@pytest.mark.parametrize("query,label", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_classifiers_rank_held_out_documents(spark, data_dir, query, label):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = query(spark, folder).join(labels, "doc_id").where("held_out").select("doc_id", "score", label).toPandas()
    folds, part = (5, 0) if label == "quality" else (4, 2)
    assert all(zlib.crc32(str(k).encode()) % folds == part for k in rows["doc_id"])
    good, bad = rows[rows[label] == 1]["score"].to_numpy(), rows[rows[label] == 0]["score"].to_numpy()
    assert ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2) > 0.95


def test_classifiers_score_odd_rows_and_do_without_labels(spark, documents):
    rows, frame = documents(1)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    trees, model = quality.fit_quality(frame, none), toxicity.fit_toxicity(frame, none)
    assert {r.score for r in quality.score_quality(frame, trees).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(frame, model).collect()} == {0.5}
    assert quality.good_documents(frame, trees).count() == len(rows)


def test_personal_data_in_very_long_texts(spark):
    # Invented addresses; each text would take hours if work grew with its length squared.
    many = "".join(f"mail u{k}@x.org é " for k in range(100_000))
    texts = [many, "7" * 1_000_000, "1." * 300_000, "+1(" * 200_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = {r.doc_id: r for r in personal_data.personal_data_report(personal_data.find_personal_data(frame)).collect()}
    assert [counts[k].n_email for k in range(4)] == [100_000, 0, 0, 0]
    assert counts[0].spans.endswith(f"email:{many.rindex('u')}:{len(many) - 3}")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame).collect()}
    assert masked[0] == "mail [email] é " * 100_000 and masked[1] == texts[1]


def test_masks_of_overlapping_findings(spark):
    # Invented numbers: a phone number that holds an IP address, then an e-mail address.
    rows = [(1, "﻿é +1.20.30.40 555 a@b.cd"), (2, "😀 x@1.2.3.4 ﻿"), (3, "")]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert plain(masked) == in_order([(1, "﻿é [phone] [email]"), (2, "😀 [email] ﻿"), (3, "")])


def test_reworded_licence_texts(documents):
    texts = {label: text for label, _, text in license_scan.TEXTS}
    # The opening phrase is changed, so only the text as a whole gives the licence away.
    mit = texts["mit"].replace("to any person", "to every human being").replace("furnished", "given, by post or otherwise,")
    shuffled = " ".join(sorted(texts["mit"].split())) + " permission is hereby granted copies or substantial portions of the software"
    rows = [(1, "intro " * 500 + mit + " end"), (2, mit.replace("substantial", "some")), (3, shuffled), (4, texts["isc"]),
            (5, texts["bsd"].replace("Redistribution and use", "Use")), (6, "Permission is hereby granted."), (7, None), (8, ""),
            (9, (texts["bsd"].replace("Redistribution and use", "Use") + "\n") * 300)]
    _, frame = documents(rows=rows)
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame).collect()}
    assert got == {1: "mit", 2: "", 3: "", 4: "isc", 5: "bsd", 6: "", 7: "", 8: "", 9: "bsd"}
    assert license_scan.scan_licenses(frame.limit(0)).collect() == []
