"""Chat formatting, hard negatives and collocations, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import floor

import numpy as np
import pytest

from marquee.llm import chat_format, collocations, hard_negatives
from tests.llm.brute import lower
from tests.llm.conftest import in_order, plain

CHAT = "conv_id long, turn long, role string, text string, place string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def chats():
    """Made-up conversations, some of which imitate the template's marks."""
    rnd = random.Random(3)
    marks = ["</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<<TURN>>", "<", "[", "\\", "/s>", "s>", " ", "é", "\n"]
    rows = []
    for conv in range(60):
        for turn in range(rnd.randint(1, 9)):
            role = rnd.choice(["user", "assistant", "system", "tool"]) if conv % 3 == 0 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, "".join(rnd.choice(marks) for _ in range(rnd.randint(0, 12)))))
    return rows + [(None, 0, "user", "lost"), (70, None, None, None), (71, 1, "user", "x"), (71, 1, "user", "x"), (72, 0, "assistant", "long " * 200_000)]


def test_conversations_come_back_as_they_were(spark):
    rows = chats()
    frame = spark.createDataFrame([(*r, "x") for r in rows], CHAT).repartition(5)
    got = {r.conv_id: r for r in chat_format.conversation_digests(frame).collect()}
    said = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1] or 0, r[2] or "", r[3] or "")):
        said.setdefault(conv, []).append((role or "", text or ""))
    assert set(got) == set(said)
    for conv, turns in said.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), digest(learnt))


def test_turn_order_is_checked(spark):
    rows = [(1, 0, "system"), (1, 1, "user"), (1, 2, "assistant"), (2, 0, "user"), (2, 1, "user"), (2, 2, "tool")]
    frame = spark.createDataFrame([(c, t, r, "hi", "") for c, t, r in rows], CHAT)
    segments = chat_format.format_conversations(frame).orderBy("conv_id", "place").collect()
    assert [s.problem for s in segments if s.problem] == ["user after user", "tool after user"]
    assert "".join(s.text for s in segments if s.conv_id == 1) == "<<SYS>>hi<</SYS>>[INST]hi[/INST]<s>hi</s>"
    assert [s.text for s in segments if s.loss] == ["hi"]


def test_a_template_whose_marks_cannot_be_told_apart_is_refused():
    with pytest.raises(ValueError):
        chat_format.Template({"user": chat_format.Turn("<u>", "<<u>")}, {}, chat_format.Turn("{", "}"))


def test_an_empty_table_has_no_conversations(spark):
    assert chat_format.conversation_digests(spark.createDataFrame([], CHAT)).collect() == []


def mined(rows, every, positives, negatives, low, high):
    fixed = {}
    for vec, vector, label in rows:
        if None not in (vec, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            one = (label, [floor(x * 256) for x in vector])
            fixed[vec] = min(one, fixed.get(vec, one))
    score = lambda a, b: sum(x * y for x, y in zip(fixed[a][1], fixed[b][1]))
    out = []
    for a in (v for v in fixed if v % every == 0):
        others = sorted((-score(a, v), v) for v in fixed if v != a)
        for top, match in [o for o in others if fixed[o[1]][0] == fixed[a][0]][:positives]:
            found = [o for o in others if fixed[o[1]][0] != fixed[a][0] and low * -top <= 100 * -o[0] <= high * -top][:negatives]
            out += [(a, match, n, vec, -top, -s) for n, (s, vec) in enumerate(found, 1)]
    return out


@pytest.mark.parametrize("components_each", [1 << 18, 160])
def test_hard_negatives(spark, monkeypatch, components_each):
    monkeypatch.setattr(hard_negatives, "COMPONENTS_EACH", components_each)
    monkeypatch.setattr(hard_negatives, "ANCHORS_EACH", 7)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] + rng.normal(size=8) * (0.3 + k % 3)).astype(np.float32).tolist(), int(k % 6 if k % 7 else 2)) for k in range(200)]
    rows += [(k, rows[5][1], 1) for k in range(200, 230)]  # ties
    rows += [(300, None, 1), (305, [1.0, None], 1), (310, [float("nan")] * 8, 2), (315, [float("inf")] * 8, 2), (320, [1.0] * 8, None), (None, [1.0] * 8, 1),
             (325, [], 3), (330, [0.0] * 8, 3), (335, [2.0, 1.0], 3), (340, [900.5] * 8, 4), (5, rows[9][1], 0), (5, rows[9][1], 0), (345, [0.5] * 8, 99)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, block string").repartition(4)
    got = hard_negatives.mine_hard_negatives(frame, "vec_id % 5 = 0", 4, 3)
    want = mined(rows, 5, 4, 3, 50, 95)
    assert len(want) > 300 and plain(got) == in_order(want)
    assert hard_negatives.mine_hard_negatives(frame.limit(0)).collect() == []


@pytest.mark.parametrize("size,largest", [(3, 10), (64, 1 << 20), (700, 1 << 25), (9000, 300)])
def test_residues_give_exact_products(size, largest):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-largest, largest, (5, size)) for _ in range(2))
    exact = a.astype(object) @ b.astype(object).T
    bound = int(max(map(abs, exact.ravel())))
    assert (hard_negatives.exact_products(a, b, bound).astype(object) == exact).all()


def phrases(rows, longest, least, per_lang, inside):
    times, words = {}, Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower(text)):
            w = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(w)
            for n in range(1, longest + 1):
                times.setdefault(lang or "und", Counter()).update(tuple(w[k:k + n]) for k in range(len(w) - n + 1))
    out = []
    for lang, f in times.items():
        rows = []
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {}
        for p, a in some.items():
            for n in range(2, len(p)):
                for k in range(len(p) - n + 1):
                    inner[p[k:k + n]] = max(a, inner.get(p[k:k + n], 0))
        for p, a in some.items():
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * inner.get(p, 0) < inside * a:
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, words[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(rows)[:per_lang], 1)]
    return out


@pytest.mark.parametrize("block_bytes", [8 << 20, 3000])
def test_collocations(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(collocations, "RELATION_BYTES", block_bytes)
    monkeypatch.setattr("marquee.llm.text_arrays.BLOCK_BYTES", block_bytes)
    rnd = random.Random(5)
    pool = ["The", "the", "of", "größe", "Ärger", "new york", "new york city", "a\tb", "x", "日本", "a a a a a", "san, jose", "so\rfar", "end.", "\n", "no break"]
    rows = [(" ".join(rnd.choice(pool) for _ in range(rnd.randint(0, 40))), rnd.choice(["en", "en", "en", "de", None, "und"])) for _ in range(250)]
    rows += [(None, "en"), ("", None), (" ,,. ", "fr"), ("the new york city " * 3000, "en"), rows[0], rows[0]]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, times int, id int").repartition(4)
    got = plain(collocations.collocations(frame, least=5, per_lang=25))
    want = phrases(rows, 4, 5, 25, 80)
    assert len(want) > 60 and got == in_order(want)


def test_no_collocations_in_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
