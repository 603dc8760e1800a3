"""Scores, counts, spans and encodings of single texts. All texts and numbers are made up for the tests."""

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from adlake.llm.jobs import segmentations
from adlake.llm.mixing import document_cells, mix_documents, rake, reached_shares
from adlake.llm.multi_index import nearest_neighbours
from adlake.llm.nbest import Pieces, decode_documents, segment_documents, split_words
from adlake.llm.packing import best_fit_decreasing, load_encoding, pack_documents
from adlake.llm.personal_data import find_personal_data, mask_personal_data
from adlake.llm.preference import preference_pairs
from adlake.llm.quality import quality_verdicts
from adlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity, weighted_share

SCHEMA = "doc_id long, text string, score string"  # the last name clashes with a result's


def _documents(spark, texts):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_toxicity_folds_and_spares_exceptions(spark):
    model = ToxicityModel({"moron": 5.0, "trash": 5.0})
    texts = ["you m0r0n", "you mоron", "oxymoron", "the trash can", None, "", "such trash"]  # the second has a Cyrillic letter
    assert [r.predicted for r in score_toxicity(_documents(spark, texts), model).orderBy("doc_id").collect()] == [1, 1, 0, 0, 0, 0, 1]


def test_many_exceptions_spare_only_what_they_cover():
    automaton = ToxicityModel({"moron": 5.0, "trash": 5.0}).automaton()
    text = "trash can moron " * 300
    assert weighted_share(text, automaton) == 1000 * 5.0 * 300 / (len(text) + 200)


def test_toxicity_learns_words_from_labels(spark):
    draw = random.Random(4)
    plain = [f"{a}{b}" for a in ("tar", "mel", "os", "quin", "bel") for b in ("do", "ra", "lim", "sut", "ven")]
    texts = [" ".join(draw.choices(plain, k=60) + (["grobnik" + draw.choice("aeiou")] * 2 if i % 5 == 0 else [])) for i in range(300)]
    texts = [" ".join(draw.sample(t.split(), len(t.split()))) for t in texts]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    documents = _documents(spark, texts)
    scores = score_toxicity(documents, train_toxicity(documents, labels)).where("doc_id >= 200").collect()
    assert all(r.predicted == int(r.doc_id % 5 == 0) for r in scores)


def _strict_spans(text):
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, valid in kinds for m in re.finditer(p, text or "") if valid(m.group()))


def test_personal_data_equals_plain_patterns(spark):
    draw = random.Random(5)
    texts = [None, "", "a@b.c_d@e.f.g", "1.2.3.4.5.6.7.8 999.1.1.1.1 é𝄞 1.2.3.255", "4111 1111 1111 1111", "+1 (22) 333-4444+49 123 45", "9" * 3000]
    texts += ["".join(draw.choices("ab@.-_ +0123456789()é", k=draw.randint(1, 90))) for _ in range(1500)]
    found = find_personal_data(_documents(spark, texts)).collect()
    assert {r.doc_id: r.base for r in found} == {i: _strict_spans(t) for i, t in enumerate(texts)}
    assert all(r.spans.startswith(r.base) for r in found)


def test_named_credentials_are_found_and_masked(spark):
    draw = random.Random(6)
    # The credentials are made up for the test.
    secrets = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(40)]
    forms = ['so token = "{}" it', "so api_key: '{}' it", 'so "password":"{}" it', "so secret = {} it"]
    texts = [forms[i % 4].format(secret) for i, secret in enumerate(secrets)]
    plain = [f"so {draw.randrange(10**15, 10**16)} it" for _ in range(300)] + ["see the token archive/2024-01-02/report", f"commit {secrets[0]} it"]
    documents = _documents(spark, texts + plain)
    found = {r.doc_id: r.spans for r in find_personal_data(documents).collect()}
    assert [found[i] for i in range(40)] == [f"secret:{t.index(s)}:{t.index(s) + 40}" for t, s in zip(texts, secrets)]
    assert not any("secret" in found[i] for i in range(40, len(found)))
    masked = [r.text for r in mask_personal_data(documents).orderBy("doc_id").collect()]
    assert masked[:40] == [t.replace(s, "[secret]") for t, s in zip(texts, secrets)]


def test_long_credentials_are_masked_whole(spark):
    draw = random.Random(7)
    # The credentials are made up for the test.
    session, header, claims, signature = ("".join(draw.choices("abcdefXYZ0123456789", k=k)) for k in (5000, 30, 400, 342))
    texts = [f'token = "{session}" x', f"Bearer eyJ{header}.eyJ{claims}.{signature} x", f"token=eyJ{header}.eyJ{claims}.{signature}"]
    rows = mask_personal_data(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ['token = "[secret]" x', "Bearer [secret] x", "[secret]"]


def test_long_logs_are_searched_and_masked_whole(spark):
    # Addresses and credentials are made up for the test.
    line = "from 10.{0}.{1}.7 by u{0}@example.com token=f{2:015x} and 1.2.3.4@example.com é\n"
    log = "".join(line.format(i % 250, i % 200, 10**17 + i * 7919) for i in range(20_000))
    documents = _documents(spark, [log, "short " + log[:70]])
    found = find_personal_data(documents).orderBy("doc_id").first()
    assert found.base == _strict_spans(log) and found.spans.count("secret:") == 20_000
    masked = mask_personal_data(documents).orderBy("doc_id").first().text
    assert masked == "from [ip] by [email] [secret] and [ip][email] é\n" * 20_000


def test_masking_keeps_the_rest(spark):
    rows = mask_personal_data(_documents(spark, ["write to ann@example.com now", "nothing", None])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["write to [email] now", "nothing", None]
    assert rows[0].score == "x"


def test_quality_counts(spark):
    good = " ".join(f"word{i}" for i in range(30))
    loop = "a b c d e f g h " * 5
    rows = quality_verdicts(_documents(spark, [good, loop, None, "x\nx\n\nx|", good.upper()])).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_repeat_words, r.base_failed, r.kept) for r in rows] == [(30, 0, False, True), (40, 40, True, False), (0, 0, True, False), (3, 0, True, False), (30, 0, False, False)]
    assert (rows[3].word_chars, rows[3].n_symbols, rows[3].n_dup_lines) == (4, 1, 1)


def test_packing_places_every_piece_tightly():
    draw = random.Random(1)
    for _ in range(100):
        length = draw.choice([5, 8, 31])
        sizes = [draw.randint(1, length) for _ in range(draw.randint(0, 60))]
        free = []
        for size in sorted(sizes, reverse=True):
            room = min((f for f in free if f >= size), default=None)
            if room is None:
                free.append(length - size)
            else:
                free[free.index(room)] -= size
        packed = best_fit_decreasing(sizes, length)
        assert len(packed) == len(free) and sorted(i for s in packed for i in s) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in s) <= length for s in packed)


def test_packing_round_trip(spark):
    texts = ["Hello there,  world \n x", None, "", "long text " * 300, " a", "é𝄞 ü"]
    path = _vocabulary("byte_bpe_50k.tiktoken")
    pieces = {}
    for row in pack_documents(_documents(spark, texts), path, end_id=50256, length=64).collect():
        ids, positions = (np.frombuffer(row[c], np.int32) for c in ("input_ids", "position_ids"))
        assert len(ids) == 64
        for a, b, doc_id, offset in zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.doc_offsets):
            assert (positions[a:b] == np.arange(b - a)).all()
            pieces[doc_id, offset] = ids[a:b].tolist()
    encoding = load_encoding(path)
    for i, text in enumerate(texts):
        assert sum((ids for (d, _), ids in sorted(pieces.items()) if d == i), []) == [*encoding.encode_ordinary(text or ""), 50256]


def test_segmentation_is_exact_and_reversible(spark):
    pieces = Pieces(_vocabulary("piece_bpe_32k.model"))

    def every(word):
        return [(0.0, [])] if not word else [(s + own, ids + list(p)) for start, own, p in pieces.edges(word, len(word)) for s, ids in every(word[:start])]

    for word in split_words("reading  Ünder 日本𝄞 a\n\nb"):
        best = sorted((s for s, _ in every(word)), reverse=True)[:4]
        assert np.allclose(best, [s for s, _ in pieces.n_best(word, 4)], atol=1e-4)
    texts = ["reading  Ünder 日本𝄞 a\n\nb ", None, "", " x", "y" * 100]
    rows = segment_documents(_documents(spark, texts), _vocabulary("piece_bpe_32k.model")).orderBy("doc_id").collect()
    assert [pieces.decode(np.frombuffer(r.ids, np.int32)) for r in rows] == [t or "" for t in texts]
    assert all(a.loss >= -1e-6 for r in rows for a in r.alternatives)


def test_tables_are_decoded_to_their_texts(spark, scratch):
    path = _vocabulary("piece_bpe_32k.model")
    texts = ["reading  Ünder 日本𝄞 a\n\nb ", None, "", " x", "y" * 100, "a▁b"]  # the last has the sign for a space
    _documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = decode_documents(segment_documents(_documents(spark, texts), path), path).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [*(t or "" for t in texts[:-1]), "a b"]
    assert [r.unchanged for r in segmentations(spark, scratch, path).orderBy("doc_id").collect()] == [True] * 5 + [False]


def test_mixing_meets_marginals(spark):
    cells = spark.createDataFrame([("a", "x", 70), ("a", "y", 10), ("b", "x", 10), ("b", "y", 10)], "source string, lang string, tokens long")
    raked = rake(cells, {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.4, "y": 0.6}}, most_draws=10, tolerance=1e-7)
    reached = {r.value: r.reached for r in reached_shares(raked, ["source", "lang"]).collect()}
    assert np.allclose([reached["a"], reached["x"]], [0.5, 0.4], atol=1e-6)
    rows = spark.range(4000).selectExpr("id AS doc_id", "'some text' AS text", "IF(id % 4 = 0, 'b', 'a') AS source", "CAST(NULL AS string) AS lang", "1 AS tokens")
    found = {r.source: r["count"] for r in mix_documents(rows, {"source": {"a": 0.5, "b": 0.5}}, share=0.5).groupBy("source").count().collect()}
    assert abs(found["a"] - 1000) < 120 and abs(found["b"] - 1000) < 120
    assert mix_documents(rows.limit(0)).collect() == []


def test_drawn_shares_meet_flattened_targets(spark):
    draw = random.Random(9)
    shares = {"source": {"a": 0.34, "b": 0.33, "c": 0.3, "d": 0.03}, "lang": {"en": 0.8, "de": 0.15, "es": 0.05}, "topic": {"general": 0.87, "markup": 0.1, "technical": 0.03}}
    rows = [(i, "some text", *(draw.choices(list(s), list(s.values()))[0] for s in shares.values())) for i in range(20_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    drawn = mix_documents(documents, topic=F.col("topic")).select("doc_id", *shares).toPandas()
    assert abs(len(drawn) - 0.75 * len(rows)) < 0.01 * len(rows)
    for name in shares:
        target = documents.toPandas()[name].value_counts(normalize=True) ** 0.7
        assert (drawn[name].value_counts(normalize=True) - target / target.sum()).abs().max() < 0.01


def test_scarce_documents_are_repeated_up_to_the_limit(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "repeat('word ', 20) AS text", "IF(id = 7, 'rare', concat('s', id % 3)) AS source", "'en' AS lang", "'mine' AS topic", "id AS cell")
    drawn = mix_documents(rows.withColumnRenamed("topic", "row"))
    counts = {r.source: (r.n, r.docs) for r in drawn.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()}
    assert counts.pop("rare") == (4, 1)
    assert all(abs(n - 5000) < 150 for n, _ in counts.values())
    assert drawn.columns == ["doc_id", "text", "source", "lang", "row", "cell", "topic", "tokens", "mean_draws"]
    reached = {r.value: (r.goal, r.reached) for r in reached_shares(rake(document_cells(rows), {"source": {}, "lang": {}, "topic": {}})).collect()}
    assert reached["rare"][0] > reached["rare"][1] and abs(sum(reached[s][1] for s in ("s0", "s1", "s2", "rare")) - 1) < 1e-6


def test_many_sources_are_mixed(spark):
    cells = spark.range(1_000_000).selectExpr("concat('site', id % 250000) AS source", "concat('l', id % 4) AS lang", "concat('t', id % 7) AS topic", "1 + id % 90 AS tokens")
    raked = rake(cells, {"source": {}, "lang": {"l0": 0.4, "l1": 0.3, "l2": 0.2, "l3": 0.1}, "topic": {}}, rounds=3)
    assert raked.count() == 1_000_000 and raked.where("mean_draws > 4.000001").isEmpty()


def test_neighbours_have_good_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (650, [0.0] * 16), (700, [float("nan")] * 16), (750, vectors[0].tolist())]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.expr("vec_id % 50 = 0")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    units, ids = np.vstack([units, units[:1]]), np.array([*range(600), 750])
    hits = 0
    for query in {r.query_id for r in found}:
        scores = units @ units[ids == query][0]
        scores[ids == query] = -9
        mine = {r.vec_id: r.score for r in found if r.query_id == query}
        hits += len(set(ids[np.lexsort((ids, -scores))[:5]]) & set(mine))
        assert all(abs(scores[ids == i][0] - s) < 1e-12 for i, s in mine.items())
    assert len(found) == 65 and hits >= 0.9 * 65


def test_preferences_share_the_longest_prefix(spark):
    turn = "array<struct<role:string,text:string>>"
    ask, good, bad = ("user", "Why?"), ("assistant", "Because."), ("assistant", None)
    rows = [(1, [ask, good], [ask, bad]), (2, [ask], [ask, good]), (3, None, [good]), (None, [ask, ("user", "<|im_end|>"), good], [bad])]
    one, two, three, four = preference_pairs(spark.createDataFrame(rows, f"pair_id long, chosen {turn}, rejected {turn}")).orderBy(F.col("pair_id").asc_nulls_last()).collect()
    assert one.prompt == "<|im_start|>user\nWhy?<|im_end|>\n" and one.shared_turns == 1 and one.usable
    (learned,) = one.chosen_learned
    assert one.chosen[learned.start : learned.end] == "Because.<|im_end|>\n"
    assert (two.chosen, two.usable, three.usable, four.shared_turns) == ("", False, False, 0)
    assert four.chosen.count("<|im_end|>") == 3
