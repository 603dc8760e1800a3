"""SimHash groups, filter audits and hard negatives against brute force. All rows are made up for the tests."""

import math
import random
import re
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from adlake.llm.filter_audit import audit_filters, document_failures
from adlake.llm.hard_negatives import exact_products, hard_negatives
from adlake.llm.simhash import linked, simhash_groups

WORD = r"[^\x20\x09-\x0D]+"


# --- SimHash ------------------------------------------------------------------------------------


def _fingerprint(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(nodes, near):
    """The smallest node reachable from each node."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("block_rows", [32_768, 5])
def test_simhash_groups_match_all_pairs(spark, block_rows):
    draw = random.Random(5)
    words = [f"W{i}é" for i in range(300)]
    texts = [None, "", " \t\n", "One two", "one  TWO", "one two three"]
    for _ in range(10):
        base = draw.choices(words, k=draw.randint(40, 400))
        texts += [" ".join(base)] * 2
        for changes in (1, 1, 2, 4):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows + [(3, "One two", "x"), (None, texts[-1], "x")], "doc_id long, text string, component_id string")
    found = simhash_groups(documents.repartition(3), block_rows=block_rows).collect()
    assert len(found) == len(rows) + 2
    prints = {i: _fingerprint(text) for i, text, _ in rows}
    groups = _components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(set(groups.values())) < len(set(prints.values())) < len(prints)
    for row in found:
        doc_id = len(rows) - 1 if row.doc_id is None else row.doc_id
        assert (row.fingerprint, row.component_id) == (f"{prints[doc_id]:016x}", groups[doc_id])
    assert simhash_groups(documents.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3, 5])
def test_sliced_distances_match_plain_ones(radius):
    draw = random.Random(radius)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for one in list(prints):
        prints.add(one ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(1, 6))}))
    prints = sorted(prints, key=lambda _: draw.random())
    groups = sorted(draw.choices(range(3), k=len(prints)))
    expected = _components(range(len(prints)), lambda a, b: groups[a] == groups[b] and (prints[a] ^ prints[b]).bit_count() <= radius)
    assert linked(np.array(groups), np.array(prints, np.uint64), radius).tolist() == list(expected.values())


# --- filter audit -------------------------------------------------------------------------------


def _expected_audit(rows, labels):
    failed, seen = {}, {}
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(WORD, text)
        fails = ["A"] * (len(words) < 200) + ["B"] * (100 * len(set(words)) < 50 * len(words))
        fails += ["C"] * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text)) + ["D"] * bool(re.search("[#$%&*|]", text)) + ["E"] * (text in seen)
        seen[text] = doc_id
        failed[doc_id] = (source or "", set(fails))
    expected = {}
    for part in {p for p, _ in failed.values()}:
        here = {i: fails for i, (p, fails) in failed.items() if p == part}
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(here)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in here[i]}
                before = {i for i in here if name in here[i]} - gone
                left -= gone
                shapley[name] += len(gone)
                alone = sum(fails == {name} for fails in here.values())
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                expected[part, "".join(order), step] = [len(left), len(gone), len(before), alone, *lost]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                expected[part, "".join(order), step].append(shapley[name])
    return expected


def test_filter_audit_matches_every_order(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "Short # text"]
    for _ in range(60):
        text = draw.choices(words[: draw.choice((40, 500))], k=draw.choice((150, 260)))
        texts.append(" ".join(text + draw.choice(([], ["%"], ["ABCDEFGHIJKLMNOPQRSTUVWXYZ"] * 4))))
    texts += texts[2:30:3]
    rows = [(i, text, draw.choice(("a", "b", "", None))) for i, text in enumerate(texts)]
    labels = {i: (draw.choice((0, 1, None)), draw.choice((0, 1, None))) for i in range(0, len(rows), 2)}
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, source string, part string").repartition(3)
    labelled = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit_filters(document_failures(documents, labelled)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == _expected_audit(rows, labels)
    assert len(found) == 600 * len({source or "" for _, _, source in rows})
    assert audit_filters(document_failures(documents.limit(0), labelled)).count() == 0


def test_filter_audit_counts_repeated_rows_and_missing_ids_once_each(spark):
    documents = spark.createDataFrame([(1, "same", "a"), (1, "same", "a"), (None, "same", "a")], "doc_id long, text string, source string")
    counts = document_failures(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect()
    assert sorted((r.failed, r.n) for r in counts) == [(0b00001, 1), (0b10001, 2)]


# --- hard negatives -----------------------------------------------------------------------------


@pytest.mark.parametrize("largest", [1, 300, 2**24, 2**40])
def test_packed_products_are_exact(largest):
    draw = random.Random(largest)
    left, right = ([[draw.randint(-largest, largest) for _ in range(7)] for _ in range(n)] for n in (5, 33))
    found = exact_products(np.array(left), np.array(right))
    assert found.tolist() == [[sum(x * y for x, y in zip(a, b)) for b in right] for a in left]


def _expected_negatives(rows):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and label is not None and None not in v and all(map(math.isfinite, v))}
    expected = set()
    for anchor in whole:
        if anchor % 4:
            continue
        score = {i: sum(a * b for a, b in zip(whole[anchor][0], v)) for i, (v, _) in whole.items()}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        alike = [i for i in ranked if i != anchor and whole[i][1] == whole[anchor][1]]
        for positive in alike[:5]:
            hard = [i for i in ranked if whole[i][1] != whole[anchor][1] and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            expected |= {(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(hard[:3], 1)}
    return expected


@pytest.mark.parametrize("block_rows", [16_384, 13])
def test_hard_negatives_match_brute_force(spark, block_rows):
    draw = random.Random(7)
    rows = [(i, [draw.choice((-0.5, 0.1, 0.25, 0.75)) for _ in range(6)], draw.choice((1, 1, 1, 2, 3))) for i in range(90)]
    rows += [(i + 90, v, label + 1) for i, v, label in rows[:20]]  # copies under another label tie with their originals
    rows += [(200, None, 1), (204, [0.5, None] * 3, 1), (208, [math.nan] * 6, 2), (212, [math.inf] * 6, 1), (216, [0.5] * 6, None), (220, [0.5] * 6, 9), (224, [0.5, 0.5], 1), (228, [], 1)]
    vectors = spark.createDataFrame([(*row, 0) for row in rows + rows[:8]], "vec_id long, embedding array<double>, label int, rank int").repartition(3)
    found = hard_negatives(vectors, F.col("vec_id") % 4 == 0, block_rows=block_rows).collect()
    assert len(found) == len(set(found)) > 50
    assert set(map(tuple, found)) == _expected_negatives(rows)
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
