"""Text operators on small tables with odd rows, against brute force, round trips and known cases."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from sitepulse.llm import byte_pairs, components, labels, line_quality, simhash, surrogates, token_files, toxicity, url_filters
from tests.oracle import assert_matches

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rule string, ids string"
#: Made up for the tests: null, empty and very long texts, signs of many scripts, repeated rows.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "two words", "A b c d", "a B  c\td", "x" * 30_000, "word " * 30_000,
    "é ü ß 日本語 😀    x ½ ²", "<|endoftext|> it's <|endoftext|>", "a\x1cb\x85c  \n d ", "a b c d", "a b c d",
]


def _documents(spark, texts):
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "kept", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_site_rules_match_sql(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        judged = url_filters.judge_urls(spark.read.parquet(f"{data_dir}/{scale}/pages.parquet"), url_filters.SITE_RULES)
        assert_matches(judged, f"{data_dir}/{scale}", url_filters.SITE_VERDICTS_SQL)


def test_urls_with_odd_forms(spark):
    urls = [
        (1, None), (2, "no scheme"), (3, "HTTP://WWW.Example.COM/en/x?q#f"), (4, "http://notexample.com/en/"),
        (5, "http://a.example.com/en/1#x"), (6, "http://x.net/es"), (7, "http://x.net/es/a"), (8, "https://casino-x.org/a"),
        (9, "http://example.com"), (10, "http://a.example.com/en/1#x"),
    ]
    pages = spark.createDataFrame(urls, "page_id long, url string").selectExpr("*", "1 AS host", "2 AS verdict")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages).collect()}
    assert found[1] == found[2] == ("", "", None, "allow")
    assert found[3] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert found[4][2:] == ("com/", "allow") and found[5][2:] == ("example.com/en/", "block") == found[10][2:]
    assert found[6][2:] == (None, "allow") and found[7][2:] == ("net/es/", "block")
    assert found[8][2:] == (None, "block") and found[9][1:] == ("", None, "allow")
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def test_bpe_equals_the_tokenizers_library(spark, data_dir):
    file = byte_pairs.default_tokenizer()
    theirs = tokenizers.Tokenizer.from_file(file)
    texts = ODD_TEXTS + list(spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(100).toPandas()["text"])
    coded = _documents(spark, texts).withColumn("packed", byte_pairs.encode(F.col("text"), file))
    for row in coded.withColumn("back", byte_pairs.decode(F.col("packed"), file)).collect():
        ids = theirs.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.packed, dtype="<u4").tolist() == ids
        assert row.back == theirs.decode(ids, skip_special_tokens=False)


def test_long_texts_are_cut_between_words_only():
    bpe = byte_pairs.tokenizer(byte_pairs.default_tokenizer())
    text = "ab  cd \n e" * 40
    whole, byte_pairs.CHUNK_CHARS = bpe.encode(text), 7
    try:
        assert bpe.encode(text) == whole and bpe.decode(whole) == text
    finally:
        byte_pairs.CHUNK_CHARS = 1 << 20


def test_fingerprint_links_join_all_close_pairs(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    found = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for c in centres for _ in range(30)}
    signed = [(int(np.uint64(f).astype(np.int64)),) for f in found]
    block, simhash.BLOCK = simhash.BLOCK, 64
    try:
        links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"))
        groups = {r.node: r.component for r in components.connected_components(links).collect()}
    finally:
        simhash.BLOCK = block
    for a, b in itertools.combinations([s[0] for s in signed], 2):
        if bin((a ^ b) & (2**64 - 1)).count("1") <= 3:
            assert groups[a] == groups[b]
    for r in links.collect():
        assert bin((r.src ^ r.dst) & (2**64 - 1)).count("1") <= 3


@pytest.mark.parametrize("rows", [0, 1_000, 10**7, 10**10])
def test_thresholds_add_up_so_that_no_pair_is_missed(rows):
    sample = np.array([random.Random(i).getrandbits(64) for i in range(min(rows, 500))], dtype=np.uint64)
    plan = simhash.plan_partitions(sample, rows)
    assert sum(p.threshold + 1 for p in plan) >= simhash.DISTANCE + 1
    assert all(a.mask & b.mask == 0 for a, b in itertools.combinations(plan, 2))


def test_near_duplicates_of_odd_texts(spark):
    rows = {r.doc_id: r for r in simhash.near_duplicates(_documents(spark, ODD_TEXTS)).collect()}
    assert {rows[i].component_id for i in range(4)} == {0} and rows[0].fingerprint == "0" * 16
    assert rows[6].component_id == rows[7].component_id == rows[14].component_id == 6
    assert len(rows) == len(ODD_TEXTS)
    assert simhash.near_duplicates(_documents(spark, ODD_TEXTS).limit(0)).count() == 0


#: Made up for the tests: no real people, numbers or keys.
PRIVATE = [
    "Write to ann.05@mail.example.com or ANN.05@MAIL.EXAMPLE.COM, call +1 (377) 555-0271.",
    "ann.05@mail.example.com paid with 2390409500648966 from 10.20.30.40",
    "Emily Stone met Екатерина Иванова; Emily left.",
    "token = \"9abc9ff9ca9fb9e9c999a9eb99999999a999bdde\"",
]


def test_surrogates_are_consistent_distinct_and_of_the_same_kind(spark):
    docs = _documents(spark, [*ODD_TEXTS, *PRIVATE, PRIVATE[1]])
    out = surrogates.replace_entities(docs, "test")
    assert out.columns == docs.columns and out.count() == docs.count()
    texts = {r.doc_id: r.text for r in out.collect()}
    n = len(ODD_TEXTS)
    assert [texts[i] for i in range(n)] == ODD_TEXTS
    for old in ("ann.05@", "ANN.05@", "555-0271", "2390409500648966", "10.20.30.40", "Emily", "Stone", "Иванова", "9abc9ff9"):
        assert all(old not in texts[i] for i in range(n, n + 5)), old
    mail = re.search(r"\S+@\S+\.example", texts[n])[0]
    assert mail in texts[n + 1] and texts[n + 1] == texts[n + 4] and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.", texts[n])
    first, _, _, russian, _, again, _ = re.split(r"[ ;]+", texts[n + 2])
    assert first == again and first in surrogates.GIVEN_NAMES["latin_female"]
    assert russian in surrogates.GIVEN_NAMES["cyrillic_female"]
    assert surrogates.replace_entities(docs.limit(0), "test").count() == 0


#: Made up for the tests: no real people or numbers.  Each text with the parts that must go, and those that must stay.
PEOPLE = [
    ("John Miller called. Later Miller left, and so did Miller's dog.", "John Miller", "called Later left dog"),
    ("John O'Brien, John F. Kennedy, Mary McDonald and Anna Smith-Jones met Jan van der Berg.", "John O'Brien Kennedy Mary McDonald Anna Smith Jones Berg", "met van der"),
    ("It cost 123.456.789 euros, ISBN 978-3-16-148410-0, at 1712345678901 ms, serial 4417744280351548.", "", "123.456.789 978-3-16-148410-0 1712345678901 4417744280351548"),
    ("Екатерина Иванова и Иван Иванов. Иванова ушла.", "Екатерина Иванова Иван Иванов", "ушла"),
    ("Phone 020 7946 0958 or 555-123-4567, card 4111 1111 1111 1111.", "7946 4567 1111", "Phone card"),
    ("Will You come? You may. Leon is a town.", "", "Will You Leon"),
]


def test_people_are_replaced_throughout_and_numbers_stay(spark):
    out = surrogates.replace_entities(_documents(spark, [text for text, _, _ in PEOPLE]), "test")
    texts = {r.doc_id: r.text for r in out.collect()}
    for i, (old, gone, kept) in enumerate(PEOPLE):
        words = set(re.findall(r"[\w'.-]*\w", texts[i])) | set(re.findall(r"\w+", texts[i]))
        assert not words & set(gone.split()), texts[i]
        assert set(kept.split()) <= words, texts[i]
        assert gone or texts[i] == old
    names = re.findall(r"[А-Я]\w+", texts[3])
    assert names[1] == names[3] + "а" == names[4] and names[2] in surrogates.GIVEN_NAMES["cyrillic_male"]
    again = re.findall(r"[A-Z]\w+", texts[0])
    assert again[1] == again[3] == again[4]


def test_given_names_are_permuted_by_the_key():
    one, other = surrogates.permuted_names("a"), surrogates.permuted_names("b")
    assert len({*one.values()}) == len(one) and all(a != b for a, b in one.items())
    steps = {(names.index(one[n]) - i) % len(names) for names in surrogates.GIVEN_NAMES.values() for i, n in enumerate(names)}
    assert len(steps) > 100 and sum(one[n] == other[n] for n in one) < 30


def test_colliding_surrogates_are_drawn_again(spark):
    # All numbers of two digits are taken, so every surrogate must be drawn until it is longer.
    entities = spark.range(100).selectExpr("'card' AS kind", "lpad(id, 2, '0') AS entity")
    found = surrogates.assign_surrogates(entities, "test").toPandas()
    assert len(found) == 100 and found["surrogate"].is_unique
    assert not set(found["surrogate"]) & set(found["entity"])


@pytest.mark.parametrize("width,block", [(2, 1 << 20), (2, 6), (4, 8)])
def test_token_counts_over_block_borders(spark, scratch, width, block):
    rng = random.Random(3)
    docs = [[rng.randrange(1, 60) for _ in range(rng.choice([0, 0, 1, 2, 9, 40]))] for _ in range(60)]
    kind = f"<u{width}"
    rows = [(bytearray(np.array(d, dtype=kind).tobytes()),) for d in docs] + [(None,)]
    token_files.write_token_files(spark.createDataFrame(rows, "ids binary").coalesce(1), f"{scratch}/ids", 50256, width)
    counted = token_files.count_tokens(spark, f"{scratch}/ids", 50256, width, block).orderBy("document").collect()
    assert [r.n_tokens for r in counted] == [*map(len, docs), 0]
    with open(os.path.join(scratch, "open.bin"), "wb") as file:  # the last document is not closed
        file.write(np.array([5, 50256, 7, 8], dtype=kind).tobytes())
    counted = token_files.count_tokens(spark, f"{scratch}/open.bin", 50256, width, block).orderBy("document").collect()
    assert [r.n_tokens for r in counted] == [1, 2]


def test_token_counts_by_document_whatever_the_text(spark, scratch):
    vocabulary = byte_pairs.default_tokenizer()
    texts = ["one <|endoftext|> document", "", None, "<|endoftext|>", "a b c", "word " * 500]
    docs = spark.createDataFrame([(7 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ids = byte_pairs.encode(F.col("text"), vocabulary, id_bytes=2, special=False)
    places = token_files.write_numbered_token_files(docs.select("doc_id", ids.alias("ids")), f"{scratch}/flat", 50256, files=3)
    counted = {r.doc_id: r.n_tokens for r in token_files.count_documents(spark, f"{scratch}/flat", places, 50256).collect()}
    bpe = byte_pairs.tokenizer(vocabulary)
    assert counted == {7 * i: len(bpe.encode(t or "", special=False)) // 4 for i, t in enumerate(texts)}
    assert all(bpe.decode(bpe.encode(t or "", special=False)) == (t or "") for t in texts) and counted[21] > 1


def test_token_files_hold_whole_partitions_in_their_order(spark, scratch):
    docs = spark.range(0, 40, 1, 2).select(F.expr("id % 7").alias("doc_id"), F.expr("cast(repeat('ab', int(id)) as binary)").alias("ids"))
    places = token_files.write_numbered_token_files(docs, f"{scratch}/flat", 50256)
    files = places.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("document", "doc_id"))).alias("found")).collect()
    found = sorted([(r.document, r.doc_id) for r in f.found] for f in files)
    assert found == sorted([(i, (i + start) % 7) for i in range(20)] for start in (0, 20))
    counted = token_files.count_documents(spark, f"{scratch}/flat", places, 50256).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in counted) == sorted((i % 7, i) for i in range(40))


def test_forward_backward_equals_all_labellings():
    rng = np.random.default_rng(1)
    fit, follow = rng.normal(size=(1, 7)) * 2, rng.normal(size=(2, 2))
    total, good = 0.0, np.zeros(7)
    for y in itertools.product((0, 1), repeat=7):
        weight = np.exp(sum(f / 2 if g else -f / 2 for f, g in zip(fit[0], y)) + sum(follow[a, b] for a, b in zip(y, y[1:])))
        total, good = total + weight, good + weight * np.array(y)
    assert np.allclose(line_quality.good_lines(fit, follow)[0][0], good / total)
    text = "\n".join("ab|c!"[: i % 5] * (i + 1) for i in range(9))
    weights = rng.normal(size=3 * line_quality.OWN_FEATURES + 1)
    features, sizes = line_quality.line_features(text)
    chain = line_quality.good_lines((features @ weights)[None], follow)[0][0]
    model = line_quality.LineModel(weights, follow, 1.0, 0.0)
    assert np.isclose(line_quality.document_quality(text, model), np.average(chain, weights=sizes))


@pytest.mark.parametrize("job,label,least", [(line_quality, "quality", 0.97), (toxicity, "toxic", 0.97)])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    folder = f"{data_dir}/sf0.1"
    scored = job.score_documents(spark, folder).where("held_out").toPandas()
    truth = pd.read_parquet(f"{folder}/labels.parquet")
    both = scored.merge(truth, on="doc_id")
    assert (both["predicted"] == both[label]).mean() >= least and both["score"].between(0, 1).all()


def test_terms_are_learned_whatever_the_openings_but_not_from_copies(spark):
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(99)) for _ in range(30))
    # Made up for the test: "zog" stands in different toxic texts, "copied" in one text and its near copies.
    toxic = [f"A reader wrote to us: {filler()} you zog {filler()}" for _ in range(40)]
    same = filler() + filler()
    toxic += [f"{same} copied {same} {i}" for i in range(40)]
    clean = [f"A reader wrote to us: {filler()} {filler()}" for _ in range(200)]
    texts = spark.createDataFrame([(t, 1) for t in toxic] + [(t, 0) for t in clean], "text string, label int")
    learned = toxicity.learn_terms(texts)
    assert "zog" in learned and "copied" not in learned and "reader" not in learned


def test_scores_of_odd_texts_without_labels(spark):
    docs = _documents(spark, ODD_TEXTS)
    none = labels.training_texts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"), "toxic")
    model = toxicity.fit(none)
    assert docs.select(toxicity.score(docs.text, model).alias("s")).where("s between 0 and 0.5").count() == len(ODD_TEXTS)
    quality = line_quality.fit(none.toPandas())
    assert docs.select(line_quality.score(docs.text, quality).alias("s")).where("s between 0 and 1").count() == len(ODD_TEXTS)


def test_folded_terms_and_exceptions():
    lexicon = toxicity.Lexicon({"idiot": 2.0, "trash": 1.0})
    for text in ("IDIOT", "1d10t", "іdіоt", "ｉｄｉｏｔ", "idiot$$$", "an ídiot."):
        assert lexicon.hits(text) == 2.0, text
    for text in ("", "idiots", "the trash can", "patriot"):
        assert lexicon.hits(text) == 0.0, text
    assert lexicon.hits("trash can trash") == 1.0


def test_pipeline_keeps_columns_and_good_first_copies(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, folder)
        assert docs.columns == columns and 0 < docs.count() <= before, name
    assert corpus_pipeline.run(spark, folder).where("n_tokens > 0").count() > 0


def test_token_table_is_in_the_order_of_the_mix(spark, scratch):
    # Later files are larger, and Spark reads large files first.
    docs = spark.range(0, 600, 1, 12).selectExpr("id AS doc_id", "'s' AS source", "repeat(concat(id, ' '), int(id)) AS text")
    docs.write.parquet(f"{scratch}/mixed")
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{scratch}/mixed"), scratch)
    assert [r.doc_id for r in tokens.select("doc_id").collect()] == [*range(600)]
    tokens.write.parquet(f"{scratch}/tokens")
    assert [r.doc_id for r in spark.read.parquet(f"{scratch}/tokens").orderBy("place").collect()] == [*range(600)]


def test_one_row_of_every_group_of_copies_stays(spark):
    # Made up for the test: repeated rows, rows without an id, and one id with two texts.
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "only here"), (None, "twice here"), (None, "twice here"), (2, "one text"), (2, "another one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_first_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted({*rows} - {(None, "a b c d")}, key=str)


def test_common_names_are_found_and_stay_different(spark):
    # Made up for the test: no real people.
    text = "John Miller, Mary Jones, Anna and Thomas Weber met Mark Fisher; Алексей Петров left. Mark the date. Annapolis"
    (out,) = surrogates.replace_entities(_documents(spark, [text]), "test").collect()
    for old in ("John", "Miller", "Mary", "Jones", "Anna ", "Thomas", "Weber", "Mark F", "Fisher", "Алексей", "Петров"):
        assert old not in out.text, old
    assert out.text.endswith(" left. Mark the date. Annapolis")
    names = [(name,) for names in surrogates.GIVEN_NAMES.values() for name in names]
    entities = spark.createDataFrame(names, "entity string").select(surrogates.kind_of(F.col("entity")).alias("kind"), "entity")
    found = surrogates.assign_surrogates(entities, "test").toPandas()
    assert len(found) == len(names) == found["surrogate"].nunique() and (found["surrogate"] != found["entity"]).all()


def test_phone_numbers_of_many_countries_are_found(spark):
    # Made up for the test: no real numbers.
    numbers = ["+44 20 7946 0958", "+33 6 12 34 56 78", "+49 (0)30 901820-55", "+39.06.6982.1234", "+45 12 34 56 78", "+7 495 123-45-67", "+358 9 1234567", "+14155550132", "(377) 555-0271"]
    out = surrogates.replace_entities(_documents(spark, [f"Call {n}, or 3 + 4 times." for n in numbers]), "test")
    texts = {r.doc_id: r.text for r in out.collect()}
    for i, number in enumerate(numbers):
        shape = re.escape(re.sub("[0-9]", "0", number)).replace("0", "[0-9]")
        assert number not in texts[i] and re.fullmatch(rf"Call {shape}, or 3 \+ 4 times\.", texts[i]), texts[i]


def test_line_model_learns_from_late_lines():
    # Made up for the test: bad texts open like good ones and turn to junk after 50 lines.
    clean, junk = "The river rises in the hills and flows to the sea.\n", "$$ || ## 99 || $$ %% 99\n"
    model = line_quality.fit(pd.DataFrame({"text": [clean * 50, clean * 50 + junk * 160] * 20, "label": [1, 0] * 20}))
    assert line_quality.document_quality(clean * 9, model) > line_quality.document_quality(junk * 9, model) + 0.4
