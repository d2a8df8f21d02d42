"""Packing, tokenizer alignment and spelling variants against brute force.

All texts are made up for these tests.
"""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stacklens.llm import alignment, packing, spelling

SCHEMA = "doc_id bigint, text string, n bigint, length string, ids string, word string, links string"
ODD = [
    None, "", " ", "\n\n", "a", "One two  three\tfour.\n\nFive's 1234 é ß 中文 <|endoftext|>", "x" * 9_000, "word " * 9_000, "same text", "same text",
    " lead", "trail ", "a\nb c", "▁ low line", "\x1cA\x85B　C", "tab\there", "\r\n", "é ́x", "nul\x00byte",
]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", "y", "z", "w") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def read(path):
    with open(path, encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def odd_texts(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).select("text").collect()
    return [*ODD, *(r.text for r in rows[:150])]


# --- packing -------------------------------------------------------------------------


def place_one_by_one(lengths, capacity, weights):
    """Residuals of every sequence after placing each piece by itself."""
    limits, bins = np.array(capacity, float), []
    for length in sorted(lengths, reverse=True):
        need = np.array([length, 1, length**2], float)
        norms = [(sum(np.array(weights) * ((b - need) / limits) ** 2), i) for i, b in enumerate(bins) if (b >= need).all()]
        if not norms:
            bins.append(limits.copy())
            norms = [(0, len(bins) - 1)]
        bins[min(norms)[1]] -= need
    return bins


@pytest.mark.parametrize("capacity", [(40, 40, 1600), (40, 3, 1600), (40, 40, 700), (40, 5, 900)])
def test_the_plan_packs_as_well_as_placing_pieces_one_by_one(capacity):
    rng = random.Random(sum(capacity))
    for _ in range(30):
        lengths = [rng.randint(1, 26) for _ in range(rng.randint(1, 120))]
        counts = sorted(Counter(lengths).items(), reverse=True)
        runs = packing.plan_runs(counts, capacity, (1.0, 0.01, 0.01))
        found, rank = defaultdict(list), 0
        for length in sorted(lengths, reverse=True):
            start, each, first, offset, of_length = runs[np.searchsorted(runs[:, 0], rank, "right") - 1]
            turn, place = divmod(rank - start, each)
            assert of_length == length
            found[first + turn].append((offset + place * length, length))
            rank += 1
        for placed in found.values():
            placed.sort()
            assert [o for o, _ in placed] == [0, *np.cumsum([n for _, n in placed])[:-1]]
            assert sum(n for _, n in placed) <= capacity[0] and len(placed) <= capacity[1] and sum(n * n for _, n in placed) <= capacity[2]
        assert abs(len(found) - len(place_one_by_one(lengths, capacity, (1.0, 0.01, 0.01)))) <= 1


def test_packed_sequences_hold_every_token(spark, odd_texts, folder):
    from tokenizers import Tokenizer

    content = read(f"{folder}/word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(content)
    docs = table(spark, odd_texts)
    packed = packing.pack(packing.token_pieces(docs, content, end_id=1, max_tokens=512), max_tokens=512).cache()
    stored = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    rows = defaultdict(list)
    for r in packed.collect():
        ids = stored[r.sequence_id][r.offset : r.offset + r.length]
        assert ids.tobytes() == bytes(r.ids)
        rows[r.doc_id].append((r.piece, r.start, ids.tolist()))
    for i, text in enumerate(odd_texts):
        pieces = sorted(rows[i])
        assert [p for p, _, _ in pieces] == list(range(len(pieces))) and all(s == 512 * p for p, s, _ in pieces)
        assert sum((ids for _, _, ids in pieces), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    total = sum(map(len, stored.values()))
    assert max(map(len, stored.values())) <= 512 and len(stored) <= -(-total // 512) + 1
    assert packing.pack(packing.token_pieces(docs.limit(0), content, end_id=1)).count() == 0


def test_no_sequence_exceeds_its_documents(spark):
    pieces = spark.range(1000).selectExpr("id doc_id", "0 piece", "id % 7 + 1 length", "'x' sequence")
    packed = packing.pack(pieces, max_tokens=100, max_docs=4).groupBy("sequence_id").agg(F.count("*").alias("n"), F.sum("length").alias("t"))
    assert packed.agg(F.max("n"), F.max("t"), F.count("*")).first()[::2] == (4, 250)


# --- alignment -----------------------------------------------------------------------


def test_products_equal_dense_matrices():
    rng = np.random.default_rng(2)
    for _ in range(20):
        a, b = rng.integers(0, 2, (rng.integers(1, 8), 6)), rng.integers(0, 2, (6, rng.integers(1, 8)))
        sparse = [alignment.Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (a, b)]
        dense = np.zeros((len(a), b.shape[1]), int)
        row, column, value = alignment.product(*sparse)
        dense[row, column] = value
        assert (dense == a @ b).all()
        turned = alignment.transposed(sparse[0], 6)
        assert [turned.columns[i:j].tolist() for i, j in zip(turned.starts, turned.starts[1:])] == [np.nonzero(c)[0].tolist() for c in a.T]


def aligned_by_hand(text, a, a_bytes, b, b_bytes):
    """Tokens, groups and links of one text by stepping through its bytes."""
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    ends = []
    for tokens, spell in zip(ids, (a_bytes, b_bytes)):
        joined = [spell(i) for i in tokens]
        if not text or b"".join(joined) != (" " + text).encode():
            return [], [], [], []
        ends.append(np.cumsum(list(map(len, joined))).tolist())
    groups, links, start = [], [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = [e.index(end) + 1 for e in ends]
        groups.append("|".join(",".join(map(str, i[s:t])) for i, s, t in zip(ids, start, stop)))
        links.append((ids[0][stop[0] - 1], ids[1][stop[1] - 1]))
        start = stop
    return *ids, groups, links


def test_alignment_equals_stepping_through_the_bytes(spark, odd_texts, folder):
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    content = read(f"{folder}/byte_bpe_50k.json")
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    a, b = Tokenizer.from_str(content), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    visible = {ByteLevel().decode([c]): c for c in map(chr, range(33, 127))}
    assert len(visible) == 94
    byte_of = {c: n for n, c in enumerate(alignment.byte_characters())}

    def a_bytes(i):
        return bytes(byte_of[c] for c in a.id_to_token(i))

    def b_bytes(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    expected = [aligned_by_hand(t or "", a, a_bytes, b, b_bytes) for t in odd_texts]
    counts = Counter(link for *_, links in expected for link in links)
    highest = defaultdict(int)
    for (_, token), n in counts.items():
        highest[token] = max(highest[token], n)
    docs = table(spark, odd_texts)
    found = {r.doc_id: r for r in alignment.score_links(alignment.align(docs, content, model)).collect()}
    for i, (ids_a, ids_b, groups, links) in enumerate(expected):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == (len(ids_a), len(ids_b), len(groups), ";".join(groups)), odd_texts[i]
        assert (r.n_links, r.count_sum) == (len(links), sum(counts[x] for x in links))
        assert r.n_best == sum(counts[x] == highest[x[1]] for x in links)
    assert found[13].n_a == 0 < found[12].n_a
    assert alignment.score_links(alignment.align(docs.limit(0), content, model)).count() == 0

    few = docs.filter("doc_id in (5, 12)")
    for kind in ("group", "overlap"):
        for r in alignment.align(few, content, model, links=kind).collect():
            ids_a, ids_b, groups, _ = expected[r.doc_id]
            pairs = [(int(x), int(y)) for g in groups for x in g.split("|")[0].split(",") for y in g.split("|")[1].split(",")]
            links = [(x >> 32, x & 0xFFFFFFFF) for x in r.links]
            assert Counter(links) == Counter(pairs) if kind == "group" else Counter(links) <= Counter(pairs)


# --- spelling ------------------------------------------------------------------------


def test_scores_are_computed_in_small_batches(spark, folder):
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        aligned = alignment.align(table(spark, ODD), read(f"{folder}/byte_bpe_50k.json"), file.read())
    scored = alignment.score_links(aligned)  # written already, so no later reader sets the size of its batches
    assert scored.count() == len(ODD) and "MapInArrow" not in scored._jdf.queryExecution().toString()


def one_edit(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + c + b for a, b in cuts for c in alphabet}
    return near - {word}


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abéz", k=rng.randint(1, 6))): rng.randint(3, 90) for _ in range(900)}
    found = {r.word: r for r in spelling.variants(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()}
    assert found.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        near = sorted((-words[w], w) for w in one_edit(word, "abéz") if w in words)
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        r = found[word]
        assert (r.n, r.n_near, r.form) == (n, len(near), forms[word])
        assert r.form_n == (words[r.form] if r.form else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_words_of_odd_texts(spark, odd_texts):
    docs = table(spark, odd_texts)
    counts = Counter()
    for text in odd_texts:
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    found = {r.word: r.n for r in spelling.word_counts(docs, held=50).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert spelling.variants(spelling.word_counts(docs.limit(0))).count() == 0
