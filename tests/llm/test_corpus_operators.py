"""Each operator against brute force, an exact round trip or held-out accuracy.

The texts are made up from numbered words; words such as `vile0` are invented insults.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retailstar.llm import (decontamination, hamming_search, language, language_model, near_duplicates,
                            packing, repeats, sharding, token_counts, toxicity)


def prose(seed, n, words=3000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


ODD = [None, "", "  \n", "one", "a b c d", "%%% !!!", "été ñandú 日本", "x" * 5000]


def test_repeated_windows_match_brute_force(docs):
    shared = prose(1, 60)
    texts = ODD + [prose(2, 40) + " " + shared, shared + "\n" + prose(3, 50), prose(4, 30), prose(4, 35),
                   prose(4, 35), "la " * 90, f"{prose(5, 36)} {prose(5, 36)}"]
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    for row in repeats.remove_repeats(docs(*texts)).collect():
        w = words[row.doc_id]
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert row.text == texts[row.doc_id]


def test_near_duplicates_match_brute_force(docs):
    base = prose(1, 200).split()
    draw = random.Random(9)
    near = [" ".join("new" + str(i) if draw.random() < 0.02 * (i % 4) else x for x in base) for i in range(30)]
    texts = ODD + near + ["One", prose(7, 50), prose(7, 50), prose(7, 52), prose(8, 6), prose(8, 7)]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs(*texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (prose(i, 50) for i in (1, 2, 3))
    rows = [(1, a), (1, b), (2, b), (None, c), (None, c), (None, a), (None, ""), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, table, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (1, b), (None, c), (None, ""), (None, None)])


def test_benchmark_windows_are_found(spark, docs):
    item = "Alpha beta gamma, delta! epsilon zeta eta theta iota kappa lambda mu"
    items = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    texts = [f"before {item.upper()} after", "alpha beta gamma delta epsilon zeta eta theta iota", "a SHORT-item here", None, ""]
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in
           decontamination.find_items(docs(*texts).withColumn("n_hit", F.lit("clash")), items).collect()}
    assert got == {0: (14, 12, ["1"]), 1: (9, 0, []), 2: (4, 2, ["2"]), 3: (0, 0, []), 4: (0, 0, [])}


def test_shards_are_gapless_and_only_the_new_one_takes_rows(spark):
    rows = spark.range(5000).union(spark.range(10)).withColumn("id", F.when(F.col("id") != 3, F.col("id")))
    placed = sharding.assign_shards(sharding.number_within_shards(sharding.assign_shards(rows, "id", 7)), "id", 8, "more")
    got = placed.collect()
    for shard in range(7):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 500
    assert {r.more for r in got if r.more != r.shard} == {7}


def test_token_functions_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer
    texts = ODD + ["a  b\n \nc's it'll", "<|endoftext|> x <|startoftext|>", "tab\t end ", prose(3, 300), "İ É a\x1cb"]
    whole = token_counts.read_definition("byte_bpe_50k.json")
    counted = token_counts.count_tokens(docs(*texts), whole).collect()
    reference = Tokenizer.from_str(whole)
    assert [r.n_tokens for r in counted] == [len(reference.encode(t or "").ids) for t in texts]
    words = token_counts.read_definition("word_bpe_49k.json")
    reference = Tokenizer.from_str(words)
    pieces = packing.token_pieces(docs(*texts), words, 1, 100).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        ids = [int(x) for r in pieces if r.doc_id == i for x in np.frombuffer(r.ids, "<u4")]
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [1]


def test_packing_places_every_row_without_gaps(spark):
    sizes = [random.Random(i).randrange(1, 101) for i in range(800)] + [100, 1, 1]
    rows = spark.createDataFrame(list(enumerate(sizes)), "id long, length long")
    placed = packing.pack(rows, 100).collect()
    assert sorted(r.id for r in placed) == list(range(len(sizes)))
    filled = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    # Within one in a hundred of the fewest sequences that could hold all tokens.
    assert max(filled.values()) <= 100 and len(filled) <= 1.01 * sum(sizes) / 100


def test_nearest_codes_match_brute_force(spark):
    codes = [random.Random(i).getrandbits(64) - 2**63 for i in range(400)] + [5] * 30 + [None]
    rows = spark.createDataFrame(list(enumerate(codes)), "id long, code long")
    got = {}
    for r in hamming_search.nearest_codes(rows, rows.where("id % 50 = 0"), 5).orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((r.distance, r.id))
    for q, found in got.items():
        far = sorted((((codes[q] ^ c) & (2**64 - 1)).bit_count(), i) for i, c in enumerate(codes) if c is not None and i != q)
        assert found == far[:5]
    assert len(got) == 9


def test_language_model_beats_token_frequencies_on_new_texts(docs):
    # Texts of two languages, each with a few frequent words of its own.
    def text(i):
        draw = random.Random(i)
        return " ".join(f"{i % 2}the{draw.randrange(4)} {i % 2}w{draw.randrange(300)}" for _ in range(60))

    rows = docs(*map(text, range(90)), None, "").withColumn("train", F.col("doc_id") % 3 > 0)
    new = [r for r in language_model.score_texts(rows, "train").collect() if not r.train]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)
    assert all(r.score < 0 for r in new)


def test_rare_words_are_likelier_in_their_usual_context(docs):
    n = 1500

    def text(*last):
        return " ".join(f"a{i} b{i % (n // 2)} c{j}" for i, j in enumerate(last))

    # Each b has two followers, which only the a before it tells apart.
    usual, swapped, wrong = (text(*[(i + by) % n for i in range(n)]) for by in (0, n // 2, 1))
    rows = docs(*[usual] * 5, usual, swapped, wrong).withColumn("train", F.col("doc_id") < 5)
    got = {r.doc_id: r for r in language_model.score_texts(rows, "train").collect()}
    assert got[5].score > got[6].score + 100 > got[7].score + 200
    assert got[5].base_score == pytest.approx(got[7].base_score)


def test_probabilities_after_a_context_add_up_to_one():
    # Counts in the texts "a b a c", "a b b" and "c a b a": each word, an unknown one and the end,
    # alone, after "b" and after "a b".
    follow = [(5, 2, 2), (4, 1, 1), (2, 0, 0), (0, 0, 0), (3, 1, 0)]
    model = language_model.Backoff(14, 4, [np.full(64, 0.6), np.full(64, 0.7)])
    context = (4, 3, 0)
    assert sum(model.probabilities(np.array([context, seen]).T, np.ones((3, 2), bool))[1]
               for seen in follow) == pytest.approx(1)


def test_failure_weights_count_every_training_text(docs):
    # Only after the 4000th letter of each text does anything but "pad" follow a word.
    def score(last):
        texts = [f"{'pad ' * 1100}x y{i % last}" for i in range(400)]
        rows = docs(*texts, "x pad").withColumn("train", F.col("doc_id") < 400)
        return next(r for r in language_model.score_texts(rows, "train").collect() if not r.train)

    # Where each "y" was seen once, another word after "x" is likelier than where two repeat.
    varied, repeated = score(400), score(2)
    assert varied.train_tokens == repeated.train_tokens == 400 * 1103
    assert varied.score > repeated.score + 2


def test_languages_are_told_apart(spark):
    sounds = {"en": ["the", "ing", "wh", "ea"], "de": ["sch", "ung", "ei", "ü"], "fr": ["eau", "tion", "é", "ou"]}
    rows = [(i, code, " ".join("".join(random.Random(i * 99 + j).choices(sounds[code], k=3)) for j in range(20)))
            for i, code in enumerate(sorted(sounds) * 40)] + [(-1, None, None), (-2, "en", "123")]
    table = spark.createDataFrame(rows, "id long, lang string, text string")
    model = language.fit_languages(table.where("id % 4 != 0"), "text", "lang", "id")
    got = table.where("id % 4 = 0 OR id < 0").select("id", "lang", language.predict_language(F.col("text"), model).alias("p"))
    for r in got.collect():
        assert r.p.lang == (r.lang if r.id >= 0 else "und") and 0 <= r.p.score <= 1


def test_insults_are_found_in_long_texts(spark):
    rows = [(i, prose(i, 60 + i % 300, 500) + (f" vile{i % 3}x " if i % 4 == 0 else " ") + prose(-i, 40, 500), int(i % 4 == 0))
            for i in range(1, 401)]
    table = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("id <= 300"), "id")
    new = table.where("id > 300").union(spark.createDataFrame([(0, None, 0), (0, "", 0)], table.schema))
    wrong = [r for r in new.select("toxic", toxicity.toxicity_score(F.col("text"), model, spark).alias("s")).collect()
             if (r.s >= 0.5) != r.toxic]
    assert len(wrong) <= 3


def test_empty_tables_give_empty_results(spark, docs):
    none = docs("x").where("false")
    assert repeats.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert decontamination.find_items(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert language_model.score_texts(none.withColumn("train", F.lit(True)), "train").count() == 0
    assert packing.pack(none.select("doc_id", F.lit(1).alias("length")), 10).count() == 0
    assert toxicity.fit_toxicity(none.withColumn("toxic", F.lit(1)), "doc_id").share == 0


def test_labels_of_one_class_give_constant_scores(docs, spark):
    rows = docs("a b", "c", "", None)
    for toxic in (0, 1):
        model = toxicity.fit_toxicity(rows.withColumn("toxic", F.lit(toxic)), "doc_id")
        scores = rows.select("doc_id", toxicity.toxicity_score(F.col("text"), model, spark)).collect()
        assert dict(map(tuple, scores)) == {0: toxic, 1: toxic, 2: 0, 3: 0}


def test_empty_source_gives_empty_results(spark, tmp_path):
    for name, columns in {"documents": "doc_id long, text string, lang string, n_chars long",
                          "labels": "doc_id long, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (language.document_languages, toxicity.document_toxicity, language_model.document_scores,
                corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0


def test_documents_keep_their_own_columns_through_every_stage(spark, folder):
    """Columns that share a name with what the operators find, a dotted and an odd one included."""
    names = ["score", "held_out", "n_shingles", "component_id", "n_words", "n_removed", "kept", "n_hit", "contaminated",
             "piece", "ids", "offset", "length", "others", "a.b"]
    table = spark.createDataFrame([(i, prose(i, 40 + i), *[f"{c} {i}" for c in names]) for i in range(6)],
                                  ["doc_id", "text", *names])
    source = folder(labels=([(0, 0)], "doc_id long, toxic int"), benchmark=([(1, prose(99, 30))], "item_id long, text string"))
    docs = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source)
        assert docs.columns == table.columns
    assert sorted(map(tuple, docs.collect())) == sorted(map(tuple, table.collect()))
    assert corpus_pipeline.STAGES[-1][1](spark, docs, source).count() == 6
    pieces = packing.token_pieces(table, packing.read_definition("word_bpe_49k.json"), 1, 100)
    assert packing.pack(pieces.select("doc_id", "piece", F.lit(5).alias("length"), F.lit("x").alias("offset")), 10).count() == pieces.count()
