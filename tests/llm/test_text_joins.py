"""Operators that compare texts with each other, against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marquee.llm import benchmark_overlap, jaccard_join, repeated_passages
from marquee.llm.suffix_arrays import suffix_array
from tests.llm import brute
from tests.llm.conftest import in_order, plain


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_passages(spark, documents, seed, block_bytes):
    rows, frame = documents(seed)
    rnd = random.Random(seed)
    items = [(5, "a"), (6, None), (None, "b c"), (7, ""), (8, "... !"), (9, "ab ab ab")]
    for k in range(25):
        words = (rnd.choice(rows)[1] or "q").split(" ")
        at = rnd.randrange(len(words))
        items.append((100 + k % 20, " ".join(words[at:at + rnd.randint(2, 30)])))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap.find_benchmark_passages(frame, benchmark, block_bytes=block_bytes)
    assert plain(benchmark_overlap.overlap_report(found).drop("hit_ranges")) == in_order(brute.overlap(rows, items))


def test_a_long_benchmark_item_is_searched_in_pieces(spark, documents):
    words = [f"wé{k}" for k in range(150)]
    items = [(1, " ".join(words) + " !"), (2, "short one")]
    rows = [(k, " ".join(words[k:k + 13 + k % 3 - 1])) for k in range(0, 150, 7)] + [(900, "a short one"), (901, " ".join(words))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pieces = benchmark.mapInArrow(benchmark_overlap._cut_items(13, 20), "item_id long, text string").collect()
    assert max(len(p.text.split()) for p in pieces) == 32
    found = benchmark_overlap.find_benchmark_passages(documents(rows=rows)[1], benchmark, block_bytes=400)
    assert all(len(r["items"]) == len(set(r["items"])) for r in found.select("items").collect())
    assert plain(benchmark_overlap.overlap_report(found).drop("hit_ranges")) == in_order(brute.overlap(rows, items))


@pytest.mark.parametrize("seed,words_each,percent,gathered", [(1, 4, 85, 512), (2, 5, 80, 512), (3, 2, 60, 3)])
def test_similar_documents(documents, monkeypatch, seed, words_each, percent, gathered):
    monkeypatch.setattr(jaccard_join, "GATHERED_SETS", gathered)
    rows, frame = documents(seed)
    got = plain(jaccard_join.link_similar(frame, words_each, percent).select("doc_id", "n_shingles", "component_id"))
    assert got == in_order(brute.similar(rows, words_each, percent))


def test_texts_around_a_common_passage_are_told_apart(documents):
    rnd = random.Random(6)
    passage = " ".join(f"p{k}" for k in range(30))
    tails = [" ".join(rnd.choice("abcdefgh") * 3 + str(rnd.randrange(50)) for _ in range(12)) for _ in range(40)]
    rows = [(k, passage + " " + " ".join(w if rnd.random() < 0.97 else "q" for w in tails[k % 40].split())) for k in range(90)]
    _, frame = documents(rows=rows)
    got = plain(jaccard_join.link_similar(frame, 4, 85).select("doc_id", "n_shingles", "component_id"))
    assert got == in_order(brute.similar(rows, 4, 85)) and len({r[2] for r in got}) > 30


@pytest.mark.parametrize("percent", [85, 40])
def test_bits_rule_out_unlike_sets_and_no_link(percent):
    rng = np.random.default_rng(3)
    bases = [rng.integers(0, 1 << 63, size, dtype=np.uint64) for size in (1, 3, 40, 70, 130, 400, 900) * 6]
    sets = [np.unique(base[rng.random(len(base)) < share]) for base in bases for share in (1, 0.97, 0.9, 0.5)]
    sets = [s for s in sets if len(s)]
    n, places = np.array([len(s) for s in sets]), np.arange(len(sets))
    bits = [jaccard_join.token_bits(s) for s in sets]
    for one, two in ((places, places), (places[::2], places[1::2])):
        found = {frozenset(p) for x, y in jaccard_join.close_pairs(n, places, bits, one, two, percent) for p in zip(x.tolist(), y.tolist())}
        both = {frozenset((a, b)): len(np.intersect1d(sets[a], sets[b])) for a in one.tolist() for b in two.tolist() if a != b}
        linked = {p for p, k in both.items() if 100 * k >= percent * (n[list(p)].sum() - k)}
        assert linked <= found and (percent < 85 or len(found) < 2 * len(linked))


def test_a_large_group_of_near_copies_is_one_component(documents):
    rnd = random.Random(4)
    words = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(rnd.choice("xyz") if rnd.random() < 0.012 else w for w in words)) for k in range(300)]
    _, frame = documents(rows=rows)
    assert plain(jaccard_join.link_similar(frame, 4, 85).select("doc_id", "n_shingles", "component_id")) == in_order(brute.similar(rows, 4, 85))


@pytest.mark.parametrize("seed,length", [(1, 40), (2, 100), (3, 33)])
@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_repeats_are_removed(documents, seed, length, shard_bytes):
    rows, frame = documents(seed)
    assert plain(repeated_passages.remove_repeats(frame, length, shard_bytes)) == in_order(brute.unrepeated(rows, length))


def test_a_common_phrase_does_not_fill_one_suffix_array(spark):
    rows = [(k, 0, 21, 1, 100 + k, False) for k in range(50)] + [(1, 30, 21, 2, 1, False), (2, 30, 21, 2, 2, False),
                                                                 (3, 30, 21, 3, 3, False), (4, 30, 21, 4, 4, True)]
    found = spark.createDataFrame(rows, repeated_passages.STRETCH)
    got = repeated_passages.repeat_candidates(found, 80, 1000).groupBy("anchor", "large").count()
    assert plain(got) == [(1, True, 50), (2, False, 2), (4, False, 1)]


def test_repeats_within_one_text_are_removed(documents):
    rows = [(1, "Of " * 60), (2, "-" * 101), (3, "x" * 100), (4, "start " + "one line of a list\n" * 9 + "end"),
            (5, "".join(map(chr, range(200, 330))))]
    _, frame = documents(rows=rows)
    got = plain(repeated_passages.remove_repeats(frame, 100))
    assert got == in_order(brute.unrepeated(rows, 100))
    assert [r[2] > 0 for r in got] == [True, True, False, True, False]


def test_empty_tables(spark, documents):
    none = documents()[1].limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap.find_benchmark_passages(none, items).collect() == []
    assert {r.n_hit for r in benchmark_overlap.overlap_report(benchmark_overlap.find_benchmark_passages(documents()[1], items)).collect()} == {0}
    assert jaccard_join.link_similar(none).collect() == []
    assert repeated_passages.remove_repeats(none).collect() == []


def by_comparison(text):
    return sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_suffix_array_is_the_sorted_order():
    rnd = random.Random(1)
    for k in range(400):
        text = np.array([rnd.randint(0, rnd.choice([1, 2, 4])) for _ in range(rnd.randint(1, 50))])
        text = np.tile(text, 1 + k % 3)
        assert suffix_array(text, 5).tolist() == by_comparison(text)


def test_suffix_array_of_repeats_runs_and_large_alphabets():
    rng = np.random.default_rng(4)
    copies = np.concatenate([rng.integers(0, 90_000, 200)] * 5 + [np.arange(3000) * 7 % 90_000, rng.integers(0, 90_000, 800)])
    for text in (np.tile([3, 1, 2], 300), np.tile([2, 2, 0, 2, 1], 200), np.repeat([1, 0, 2, 2, 1], 150), copies, np.concatenate([copies, copies])):
        assert suffix_array(text, 90_000).tolist() == by_comparison(text)
    # A million equal bytes are sorted in a moment: the shortest come first.
    assert (suffix_array(np.full(1_000_000, 45), 257) == np.arange(999_999, -1, -1)).all()


def test_many_similar_sets_are_joined_by_few_pairs():
    one, two = np.triu_indices(200, 1)
    component = np.arange(200)
    found, more = jaccard_join.nearest_pairs(component, iter([(one, two, (two - one) / 200)]))
    assert more and found.shape[1] <= 2 * 200
    assert all(abs(found[0][found[0] == k] - found[1][found[0] == k]).min() == 1 for k in range(200))
    found, more = jaccard_join.nearest_pairs(component, iter([(one[:150], two[:150], np.zeros(150))]))
    assert not more and found.tolist() == [one[:150].tolist(), two[:150].tolist()]
