"""Operators on documents against brute force, exact round trips and odd rows.

All texts are made up for these tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from stacklens.llm import (
    byte_bpe, components, decontamination, exact_dedup, language, near_duplicates, personal_data, pieces, queries, sharding,
    token_counts, token_files, toxicity,
) 

SCHEMA = "doc_id bigint, text string, lang string, ids string, key string, score int, slot string"
ODD = [
    None, "", " ", "\n\n", "a", "One two  three\tfour.\n\nFive's 1234 é ß 中文 <|endoftext|>", "x" * 60_000, "word " * 20_000,
    "same text here", "same text here", "!?", "\x1cA\x85B　C", "1.2.3.4.5.6.7.8 a@b.c_d@e.f +", "7" * 3_000, "a.b@" * 500,
] 


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "x", "y", 1, "z") for i, t in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def read(path):
    with open(path, encoding="utf-8") as file:
        return file.read()


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def corpus(seed=3, families=25):
    """Texts with edited copies and a passage that many of them share."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeghilmnorst", k=rng.randint(2, 7))) for _ in range(600)]
    shared = rng.choices(words, k=40)
    texts = []
    for _ in range(families):
        base = rng.choices(words, k=rng.randint(3, 90)) + (shared if rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_byte_bpe_equals_the_reference_library_and_decodes_exactly(docs, empty, tokenizers_dir):
    import tiktoken

    tokens = byte_bpe.read_ranks(f"{tokenizers_dir}/byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    expected = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    found = rows(byte_bpe.decode_documents(byte_bpe.encode_documents(docs, tokens), tokens))
    for i, text in enumerate(ODD):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == expected.encode_ordinary(text or "")
        assert bytes(found[i].decoded).decode() == (text or "")
    assert byte_bpe.encode_documents(empty, tokens).count() == 0


@pytest.mark.parametrize("at_marks", [True, False])
def test_texts_are_cut_only_where_matches_end(at_marks):
    rng = random.Random(5)
    letters = [*"aséÉЯ字ª×", *"' ' \n\n\t\r,.(\"17_“", "re", "\xa0", "\x85", "\u2003", "\u3000", "\x1c", "\x7f", "\u0301", "\0", "😀"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(14))) for _ in range(5_000)]  # made up
    cut, bounds = pieces.cut(pa.array(texts), at_marks)
    matches = regex.compile(pieces.SPLIT_PATTERN).findall
    for text, start, end in zip(texts, bounds, bounds[1:]):
        own = cut[start:end].to_pylist()
        assert "".join(own) == text and [m for piece in own for m in matches(piece)] == matches(text)


def test_encoders_keep_repeated_pieces_up_to_a_bound():
    asked = []

    def encode(matches):
        asked.append(len(matches))
        return pieces.flat([len(m)] for m in matches)

    encoder = pieces.PieceEncoder(encode, max_pieces=3)
    text = pa.array(["one two three two three two", None, ""]).fill_null("")
    for _ in range(3):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(text).to_pylist()] == [[3, 4, 6, 4, 6, 4], [], []]
    assert asked == [3, 1, 1]
    encoder(pa.array([" a a b b c c"]))
    encoder(text)
    encoder(text)
    assert asked[-1] == 3


def test_token_files_hold_every_document_in_order(spark, docs, empty, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer

    content = read(f"{tokenizers_dir}/byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    token_files.write_token_files(docs, f"{tmp_path}/a", content, block_bytes=30_000)
    found, start = rows(token_files.read_token_files(spark, f"{tmp_path}/a")), 0
    for i, text in enumerate(ODD):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        start += len(ids)
    assert token_files.read_token_files(spark, f"{tmp_path}/a", doc_id=5).collect() == [found[5]]
    token_files.write_token_files(empty, f"{tmp_path}/b", content)
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_token_counts_equal_the_library(docs, empty, tokenizers_dir):
    from tokenizers import Tokenizer

    content = read(f"{tokenizers_dir}/word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(content)
    found = rows(token_counts.count_tokens(docs, content, limit=100))
    for i, text in enumerate(ODD):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 100)
    assert token_counts.count_tokens(empty, content).count() == 0


def test_shards_are_even_and_stable(spark, docs, tmp_path):
    names = [f"s{i}" for i in range(10)]
    table = sharding.fill_slots(names, 1009)
    assert set(Counter(table).values()) == {100, 101}
    fewer = sharding.fill_slots(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.2 * 1009
    sharding.write_shards(docs, f"{tmp_path}/shards", names)
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert stored.count() == len(ODD)
    placed = rows(sharding.with_shard(docs, names))
    assert all(placed[r.doc_id].shard == r.shard for r in stored.collect())


def test_exact_duplicates(docs, empty):
    found = rows(exact_dedup.exact_duplicates(docs, capacity=2))
    groups = defaultdict(list)
    for i, text in enumerate(ODD):
        groups[text or ""].append(i)
    for i, text in enumerate(ODD):
        same = groups[text or ""]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert found[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_directory_splits_overfull_buckets():
    loads = {0: 5, 1: 5, 40_000: 3}
    slots = exact_dedup.directory(loads, 6, 16)
    assert len(slots) == 1 << 16
    assert slots[0] != slots[1] and slots[40_000] == slots[-1] != slots[0]
    assert slots == sorted(slots)
    assert [exact_dedup.depth_for(n, 100) for n in (0, 50, 51, 100, 101, 50 << 20)] == [0, 0, 1, 1, 2, 20]


def test_terms_count_by_words_not_by_characters(spark):
    long = "w" * 200
    texts = [f"{w} Zanthorpe {long} z@mail.test {long} Quillon {w}" for w in ("today", "later", "again")]
    texts += [f"far Yorvale {w} b c d e z@mail.test" for w in ("one", "two", "three")]  # the sixth word away
    texts += ["Zanthorpe Quillon Yorvale", *(f"plain words number{i} about nothing" for i in range(60))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = rows(personal_data.find_spans(table, remove_at=2.0, generalise_at=0.5))
    assert [texts[6][s.start : s.end] for s in found[6].spans] == ["Zanthorpe", "Quillon"]


def test_near_duplicates_equal_brute_force(spark, empty):
    texts = [*corpus(), *ODD, "Same TEXT here"]
    found = rows(near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_links_within_a_large_group_grow_with_its_documents(spark, monkeypatch):
    # made-up copies of one text; the first ones differ too much from the rest to be linked with them
    rng, made = random.Random(4), []
    words = [f"word{i}" for i in range(100)]

    def copy(number, changes):
        changed = set(rng.sample(range(5, 95), changes))
        return " ".join(f"new{number}" if i in changed else word for i, word in enumerate(words))

    table = spark.createDataFrame([(i, copy(i, 3 if i < 30 else 1)) for i in range(430)], "doc_id bigint, text string")

    def count(links):
        made.append(links.count())
        return components.components(links)

    monkeypatch.setattr(near_duplicates, "components", count)
    found = rows(near_duplicates.near_duplicates(table))
    assert len({found[i].component_id for i in range(30, 430)}) == 1
    assert max(made) < 10 * 430


def test_near_copies_meet_once_in_few_passes(spark, monkeypatch):
    # made-up texts, each with a copy that differs in one word
    rng, texts, sizes, write = random.Random(5), [], [], near_duplicates.written
    for _ in range(100):
        words = [f"word{rng.randrange(5000)}" for _ in range(300)]
        texts += [" ".join(words), " ".join([*words[:150], "other", *words[151:]])]

    def count(df, job):
        table = write(df, job)
        sizes.append(table)
        return table

    monkeypatch.setattr(near_duplicates, "written", count)
    context = spark.sparkContext
    context.setJobGroup("near copies", "near copies")
    found = rows(near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    jobs = len(context.statusTracker().getJobIdsForGroup("near copies"))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert all(found[i].component_id == i - i % 2 for i in range(200))
    assert max(table.count() for table in sizes) < 2 * len(texts)
    assert jobs < 60


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("(id * 37) % 60 a", "((id + 1) * 37) % 60 b")
    assert {r.root for r in components.components(links).collect()} == {0}


def test_benchmark_overlaps_survive_substitutions(spark, docs, empty):
    item = [f"item{i}" for i in range(20)]
    changed = [w if i not in (4, 9, 15) else "other" for i, w in enumerate(item)]
    texts = ["Before " + " ".join(item).upper() + " after", "x, " + ", ".join(changed), " ".join(item[:8]), None, "", "clean"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id bigint, text string")
    found = decontamination.benchmark_overlaps(table, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_equal, r.first_word) for r in found} == {(0, 1, 20, 1), (1, 1, 17, 1)}
    assert decontamination.benchmark_overlaps(docs, benchmark.filter("item_id != 3")).count() == 0
    assert decontamination.benchmark_overlaps(empty, benchmark).count() == 0


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


BASE = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
]


def test_personal_data_equals_the_plain_patterns(spark, empty):
    rng = random.Random(5)
    parts = ["a", "é😀", ".", "@", "-", " ", "+", "12", "4111 1111 1111 1111", "10.0.0.256", "1.2.3.4", "_", "(", "x.y@mail.test", "+1 (555) 010-9999"]
    texts = [*ODD[:7], *ODD[8:], *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400))]
    found = rows(personal_data.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    for i, text in enumerate(texts):
        expected = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(BASE) for m in re.finditer(p, text or "") if ok(m[0]))
        assert [tuple(s) for s in found[i].spans if s.kind < 4] == expected, text
    assert personal_data.find_spans(empty).count() == 0


def test_terms_beside_one_address_are_disclosing(spark):
    filler = [f"plain words number{i} about nothing" for i in range(60)]
    texts = [f"{w} Zanthorpe wrote from z@mail.test {w}" for w in ("today", "later", "again")] + ["ask Zanthorpe", *filler]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = personal_data.find_spans(table, remove_at=0.99)
    clean = rows(personal_data.sanitise(table, spans))
    assert clean[3].text == "ask [GENERALISED]"
    assert "Zanthorpe" not in clean[0].text and "[EMAIL]" in clean[0].text
    assert clean[10].text == texts[10]


def test_language_of_held_out_texts(spark, docs, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = language.fit(table.filter(~held_out))
    tested = language.identify(table.filter(held_out), model).join(table, "doc_id")
    assert tested.filter("lang = lang_pred").count() > 0.95 * tested.count()
    odd = rows(language.identify(docs, model))
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2, 3, 10, 13))
    nothing = language.fit(table.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, docs, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    table = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = toxicity.fit(table.drop("toxic"), table.filter(~held_out).select("doc_id", "toxic"))
    scored = toxicity.score_documents(table.filter(held_out), model).join(table.select("doc_id", "toxic", "text"), "doc_id").collect()
    toxic, clean = [r for r in scored if r.toxic == 1], [r for r in scored if r.toxic == 0]
    assert sum(r.score >= 0.7 for r in toxic) > 0.9 * len(toxic)
    assert sum(r.score >= 0.7 for r in clean) < 0.03 * len(clean)
    spans = Counter(r.text[s.start : s.end].lower() for r in toxic for s in r.spans)
    assert all(word.strip() == word and word for word in spans)
    assert rows(toxicity.score_documents(docs, model))[0].score == 0
    assert toxicity.score_documents(docs, toxicity.fit(table, table.limit(0))).filter("score >= 0.5").count() == 0


def test_toxic_marginals_equal_a_sum_over_all_taggings():
    from itertools import product

    rng = np.random.default_rng(3)
    model = toxicity.SpanModel(rng.normal(0, 1, (7, 1 << 18)).astype(np.float32), -0.5, 0.9)
    sizes = [0, 3, 9, 1]
    features = rng.integers(0, 1 << 18, (7, sum(sizes))).astype(np.int32)
    bounds = np.cumsum([0, *sizes])
    scores = model.bias + sum(w[i] for w, i in zip(model.weights, features))
    expected = []
    for a, b in zip(bounds, bounds[1:]):
        weight = {tags: np.exp(sum(s * t for s, t in zip(scores[a:b], tags)) + model.coupling * sum(x & y for x, y in zip(tags, tags[1:])))
                  for tags in product((0, 1), repeat=int(b - a))}
        expected += [sum(w for tags, w in weight.items() if tags[i]) / sum(weight.values()) for i in range(b - a)]
    for stretch in (2, 4, 64):  # a text runs on across the stretches it is worked through in
        toxicity._CHAIN, before = stretch, toxicity._CHAIN
        try:
            assert np.allclose(model.marginals(features, bounds)[0], expected, atol=1e-5)
        finally:
            toxicity._CHAIN = before


def test_short_benchmark_items_are_found_with_one_changed_word(spark):
    for size in range(1, 13):
        item, texts = [f"w{i}" for i in range(size)], []
        for changed in range(-1, size):
            texts.append("some text " + " ".join("new" if i == changed else w for i, w in enumerate(item)) + " goes on")
        benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "x " * 20)], "item_id bigint, text string")
        found = decontamination.benchmark_overlaps(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), benchmark)
        assert {r.doc_id for r in found.collect()} == (set(range(len(texts))) if size > 6 else {0})


def test_personal_data_of_repeated_rows_and_clashing_columns(spark):
    text = "mail a.b@mail.test or c@mail.test now"
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, None, "y")], "doc_id bigint, text string, spans string")
    spans = personal_data.find_spans(docs)
    assert [tuple(s) for s in rows(spans)[1].spans] == [(5, 0, 18), (22, 0, 33)]
    assert sorted(tuple(r) for r in personal_data.sanitise(docs, spans).collect() if r.text) == [(1, "mail [EMAIL] or [EMAIL] now", "x")] * 2


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # addresses and numbers made up for the test
    texts = ["a@b.test and c@d.test from 10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999, 10.0.0.2 or 10.0.0.3", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = rows(queries.personal_data_spans(spark, str(tmp_path)))
    assert [tuple(found[n][f"n_{kind}"] for kind in personal_data.KINDS[:4]) for n in range(4)] == [(2, 1, 0, 0), (0, 0, 1, 0), (0, 2, 0, 1), (0, 0, 0, 0)]
