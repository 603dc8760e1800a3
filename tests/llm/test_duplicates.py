"""Near-duplicates and repeated passages against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter
from functools import partial

import numpy as np

from adlake.llm.components import connected_components
from adlake.llm.minhash import hash_minima, least_agreement, links_within, near_duplicates, signature_groups, without_near_duplicates
from adlake.llm.passages import shared_windows, smallest_places
from adlake.llm.repeats import without_repeats
from adlake.llm.shingles import shingle_set
from adlake.llm.words import words
from corpus_pipeline import drop_near_duplicates

SCHEMA = "doc_id long, text string, component_id string"  # the last name clashes with a result's


def _texts():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "one two", "ONE  two", "one two three"]
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(30, 200))
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    return [(i, text, "x") for i, text in enumerate(texts)]


def _expected_groups(rows, percent=80, width=4):
    sets = {}
    for doc_id, text, _ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[doc_id] = {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rows = _texts()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for block_bytes in (16_000_000, 1500):
        found = near_duplicates(documents, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _expected_groups(rows)


def test_near_duplicates_on_wider_shingles(spark):
    rows = _texts()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=5).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _expected_groups(rows, width=5)


def test_dropping_spares_texts_alike_on_four_words_only(spark):
    text = [f"w{i}" for i in range(44)]
    texts = [text, text[:20] + ["new"] + text[21:], text + ["end"]]
    documents = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, documents, "").collect()) == [0, 1]


def test_dropping_keeps_one_row_of_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(None, one, "x"), (7, one, "x"), (7, one, "x"), (3, one + " end", "x"), (None, two, "x"), (None, two, "x"), (3, three, "x"), (None, None, "x"), (None, "", "x")]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, documents, "").collect()]
    assert sorted(found, key=str) == sorted([(3, one + " end"), (None, two), (3, three), (None, None), (None, "")], key=str)


def test_signatures_part_texts_that_share_a_template_only():
    draw = random.Random(5)
    template = [f"t{i}" for i in range(100)]
    texts = [template + [f"w{draw.randrange(10**9)}" for _ in range(100)] for _ in range(400)]
    texts += [text[:150] + ["new"] + text[151:] for text in texts[:100]]
    signatures = [hash_minima(shingle_set(" ".join(text).encode())).astype(np.uint8).tobytes() for text in texts]
    assert signature_groups(signatures, least_agreement(80)).tolist() == [*range(400), *range(100)]


def test_links_within_large_components_join_what_one_comparison_would(spark):
    draw = np.random.default_rng(4)
    kinds = draw.integers(0, 256, (12, 16), dtype=np.uint8)
    contents = []
    for i in range(300):  # half the rows are like the first one
        content = kinds[0 if i % 2 == 0 else draw.integers(12)].copy()
        content[draw.integers(16, size=2)] = draw.integers(0, 256, 2)
        contents.append(content.tobytes())
    expected = signature_groups(contents, 13).tolist()
    rows = [(1000, 1000 + i, content) for i, content in enumerate(contents)] + [(5, 5, contents[0]), (5, 6, contents[0])]
    members = spark.createDataFrame(rows, "component long, node long, content binary")
    for block_bytes in (100, 1000, 100_000):
        joined = connected_components(links_within(members, partial(signature_groups, least=13), block_bytes))
        found = {r.node: r.component for r in joined.collect()}
        assert (found.pop(5), found.pop(6)) == (5, 5)
        assert [found.get(1000 + i, 1000 + i) - 1000 for i in range(300)] == expected


def test_long_words_that_a_polynomial_confuses_are_told_apart():
    one = "a"
    for _ in range(11):
        one += one.translate(str.maketrans("ab", "ba"))
    other = one.translate(str.maketrans("ab", "ba"))
    hashes = words(f"{one} {other} {one.upper()}".encode())[2]
    assert hashes[0] == hashes[2] != hashes[1]


def test_dropping_keeps_all_columns_whatever_their_names(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(i, text if i < 3 else None, i * 10, "x", "y") for i in range(5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row long, _row string, component_id string")
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[3], rows[4]]


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    assert without_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def _without(rows, length):
    seen = Counter(text[i : i + length] for _, text in rows for i in range(len(text) - length + 1))
    result = {}
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        result[doc_id] = len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept
    return result


def test_repeats_match_brute_force(spark):
    draw = random.Random(8)
    shared = ["".join(draw.choices("abcdé ", k=draw.randint(60, 300))) for _ in range(6)]
    texts = [None, "", "a" * 500, "ab" * 300, "short"]
    for _ in range(40):
        parts = [draw.choice(shared) if draw.random() < 0.5 else "".join(draw.choices("efgh", k=draw.randint(1, 120))) for _ in range(draw.randint(1, 5))]
        texts.append("".join(parts))
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(documents, length=80).collect()}
    assert found == _without([(i, (t or "").encode()) for i, t in enumerate(texts)], 80)


def test_every_shared_passage_is_noticed(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    texts = [draw.choices(words, k=draw.randint(30, 300)) for _ in range(60)]
    texts[50:] = [draw.choices(words, k=60) for _ in range(10)]
    for source, target in zip(range(0, 40, 2), range(1, 40, 2)):
        passage = draw.choices(words, k=50)
        for at in (source, target):
            place = draw.randint(0, len(texts[at]))
            texts[at][place:place] = passage
    rows = [(i, " ".join(text), "x") for i, text in enumerate(texts)] + [(100, None, "x"), (101, "", "x"), (None, " ".join(texts[50]), "x")]
    found = shared_windows(spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)).collect()
    assert {r.doc_id for r in found} == set(range(40)) and all(r.n_shared_windows > 0 for r in found)


def test_smallest_places_of_runs():
    values = np.random.default_rng(1).integers(0, 2**64, 500, dtype=np.uint64)
    values[100:140] = values[0]
    for run in (1, 7, 31, 500):
        assert smallest_places(values, run).tolist() == sorted({at + int(values[at : at + run].argmin()) for at in range(501 - run)})
