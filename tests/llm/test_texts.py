"""Operators on texts against plain Python versions, on small made-up rows and the smallest tables."""

import glob
import hashlib
import itertools
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from harrow.llm import queries
from harrow.llm.bpe import BpeTokenizer, decode_ids, encode_texts, read_tokenizer
from harrow.llm.fingerprints import compare_with, containment, fingerprint, likeness
from harrow.llm.language_id import fit_language_model, identify_language
from harrow.llm.passages import anchors, remove_repeated_passages
from harrow.llm.similar import differences, pairs_by_difference, similar_groups
from harrow.llm.steps import DROP_SHUFFLES, saved
from harrow.llm.token_files import EliasFano, library_encoder, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts with odd characters, marks of other programs and white space of all kinds.
ODD_TEXTS = [
    None, "", " ", "\n\t ", "x", "Hello  world\tagain\r\nand\x0bon\x0c", "don't WE'LL i'm 'S", "1234 5.6e7", "aaaa aaaaaaaaa " * 3,
    "ΣΑΣ ΟΔΟΣ İstanbul ǅ", "é ́x é ﬁ", "<|endoftext|> a<|startoftext|>b <|endoftext", "日本語 テスト 한국어", "😀👍🏽 ​ ﻿",
    "a\x1cb\x1f c\x85d e f　g", "!!!??? ... --- ___ $%^", "\\n \\\\", "word " * 3000, "x" * 5000, "ab" * 2500,
]


def documents(spark, texts, ids=None):
    rows = [(i if ids is None else ids[i], t, "en", "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def table(spark, folder, name="documents"):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def random_text(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


# --- byte-pair encoding ----------------------------------------------------------------


def test_encoding_equals_the_library(spark, library):
    encoded = decode_ids(encode_texts(documents(spark, ODD_TEXTS), queries.word_tokenizer()), queries.word_tokenizer())
    for row in encoded.collect():
        ids = library.encode(ODD_TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids, ODD_TEXTS[row["doc_id"]]
        assert row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_encoding_of_random_characters(library):
    rng = random.Random(1)
    ranges = [(32, 127), (32, 127), (0xA0, 0x250), (0x370, 0x530), (0x2000, 0x2070), (0x1F300, 0x1F600)]
    texts = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(40)) for _ in range(2000)]
    ids, counts = BpeTokenizer(read_tokenizer(queries.word_tokenizer())).encode(texts)
    ends = np.cumsum(counts)
    for text, end, n, wanted in zip(texts, ends, counts, library.encode_batch(texts, add_special_tokens=False)):
        assert ids[end - n : end].tolist() == wanted.ids, text


def test_documents_encode_and_decode(spark, sf0001, library):
    texts = {r["doc_id"]: r["text"] or "" for r in table(spark, sf0001).collect()}
    found = queries.encode_and_decode(spark, sf0001).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


# --- token files -----------------------------------------------------------------------


@pytest.mark.parametrize("numbers", [[0], [5], [0, 0, 0], [1, 2, 3], [0, 1 << 30], [7] * 200, list(range(0, 90_000, 11))])
def test_elias_fano_gives_numbers_back(numbers):
    stored = EliasFano.of(np.array(numbers))
    assert stored.all().tolist() == numbers
    assert [stored.select(i) for i in range(len(numbers))] == numbers
    with pytest.raises(IndexError):
        stored.select(len(numbers))


def test_elias_fano_is_small():
    numbers = np.cumsum(np.random.default_rng(0).integers(0, 1000, 10_000))
    stored = EliasFano.of(numbers)
    assert len(stored.high) + len(stored.low) + len(stored.samples) < 10_000 * 12 / 8


def test_token_files_round_trip(spark, sf0001, library, workdir):
    docs = table(spark, sf0001).select("doc_id", "text")
    docs = docs.union(documents(spark, ODD_TEXTS, [10_000 - i for i in range(len(ODD_TEXTS))]).select("doc_id", "text"))
    path = os.path.join(workdir, "files")
    write_token_files(docs, path, queries.word_tokenizer(), 1)
    found = {r["key"]: r for r in read_token_files(spark, path).collect()}
    few = sorted(found)[::7]
    assert sorted(read_token_files(spark, path, set(few)).collect()) == [found[k] for k in few]
    start = 0
    for row in sorted(docs.collect()):
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        got = found[row["doc_id"]]
        assert (got["start"], got["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(got["token_ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_words_encoded_apart_give_the_ids_of_whole_texts(library):
    """Each different word goes to the library once; texts made up for the test mix scripts, marks and special tokens."""
    pieces = ["don't", "'S", "WE'LL", "a1b2", "...", "=", "\u0338", "<|endoftext|>", "É", "e\u0301", "İ", "²", "×", "Σς", "中", "\t", "\u0085", " ", "\n"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 9))) for _ in range(3000)] + ["plain words, plain words"] * 2
    encode = library_encoder(read_tokenizer(queries.word_tokenizer()))
    ids, counts = encode(texts)
    whole = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(x) for x in whole]
    assert ids.tolist() == [i for x in whole for i in x]
    assert "plain" in encode and "words," not in encode


def test_token_files_of_empty_and_keyless_tables(spark, workdir):
    path = os.path.join(workdir, "none")
    write_token_files(documents(spark, []), path, queries.word_tokenizer(), 1)
    assert read_token_files(spark, path).count() == 0
    path = os.path.join(workdir, "keyless")
    write_token_files(documents(spark, ["a", "b", "b"], [None, 3, 3]), path, queries.word_tokenizer(), 1)
    assert [r["key"] for r in read_token_files(spark, path).orderBy("start").collect()] == [None, 3, 3]


# --- language --------------------------------------------------------------------------


def test_languages_of_held_out_documents(spark, sf001):
    wanted = table(spark, sf001).select("doc_id", "lang")
    found = queries.predict_languages(spark, sf001).join(wanted, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)


def test_language_of_odd_texts(spark, sf0001):
    model = fit_language_model(table(spark, sf0001), sample=200)
    found = {r["doc_id"]: r for r in identify_language(documents(spark, ODD_TEXTS), model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert (found[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")), text
    assert fit_language_model(documents(spark, [])) is None
    assert identify_language(documents(spark, ["some text"]), None).first()["lang_pred"] == "und"


def test_language_with_short_texts_only(spark):
    rng = random.Random(9)
    english, greek = "the river runs past old stone houses and green fields".split(), "καλή μέρα στον κόσμο της πόλης".split()
    rows = [(i, random_text(rng, english, 40), "en", "s", None) for i in range(300)]
    rows += [(1000 + i, random_text(rng, greek, 3), "el", "s", None) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = identify_language(docs, fit_language_model(docs)).collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found]) > 0.97


# --- repeated passages ------------------------------------------------------------------


def without_repeats(texts, width=13):
    """(kept words, removed) per document, by a table of all passages."""
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][p : p + width]), i)
    out = {}
    for i, ws in words.items():
        gone = set()
        for p in range(len(ws) - width + 1):
            if first[tuple(ws[p : p + width])] < i:
                gone.update(range(p, p + width))
        out[i] = (" ".join(w for p, w in enumerate(ws) if p not in gone), len(ws), len(gone))
    return out


def test_equal_passages_share_an_anchor_and_few_anchors_are_kept():
    """Wherever a passage stands, one of its anchors is kept; about one word in four starts one."""
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 63, 5000, np.uint64)
    counts = np.array([0, 12, 13, 975, 4000])
    _, kept, place = anchors(words, counts)
    assert len(kept) < 0.3 * len(words)
    for start in rng.integers(1000, 5000 - 13, 200):
        passage = words[start : start + 13]
        alone = anchors(np.concatenate([passage, words[:5]]), np.array([13, 5]))
        assert len(alone[1]) == 1 and alone[1][0] in kept
        assert start - 1000 <= place[kept == alone[1][0]][0] <= start - 1000 + 6


def check_passages(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeated_passages(docs).collect()}
    wanted = without_repeats(texts)
    assert found == wanted
    return sum(w[2] for w in wanted.values())


def test_repeated_passages_of_documents(spark, sf001):
    assert check_passages(table(spark, sf001)) > 1000


def test_repeated_passages_at_every_shift(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(5000)]
    shared = random_text(rng, words, 13)
    texts = [f"{random_text(rng, words, a)} {shared} {random_text(rng, words, b)}" for a, b in itertools.product(range(8), (0, 3))]
    texts += [" ".join(shared.split()[:12]), shared, shared + " " + shared, "a " * 50, "a " * 49, *ODD_TEXTS]
    assert check_passages(documents(spark, texts)) > 13 * 16


def test_repeated_passages_next_to_very_long_texts(spark):
    """Texts that are handled in several pieces lose their repeats in each of them."""
    shared = " ".join(map(str, range(20)))
    texts = [shared, "x" * (5 << 20), f"{shared} a", "y" * (5 << 20), "b", f"c {shared}"]
    assert check_passages(documents(spark, texts).coalesce(1)) == 40


def test_passages_with_missing_and_equal_keys(spark):
    text = " ".join(map(str, range(20)))
    found = remove_repeated_passages(documents(spark, [text] * 4, [None, 5, 5, 6])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (5, 0), (5, 0), (6, 20)]
    assert remove_repeated_passages(documents(spark, [])).count() == 0


# --- near copies -------------------------------------------------------------------------


def test_shuffles_of_a_saved_table_leave_the_disk(spark):
    """Those of other queries stay, and so do the session's settings."""

    def shuffle_files():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return set(re.findall(r"shuffle_\d+_\S*\.data", disk.getAllFiles().mkString(" ")))

    setting, before = spark.conf.get(DROP_SHUFFLES), shuffle_files()
    counted = lambda: spark.range(1000).groupBy(F.col("id") % 7).count()
    other = counted()
    other.collect()
    kept = shuffle_files()
    assert kept - before
    table = saved(counted(), "counted")
    end = time.monotonic() + 20
    while shuffle_files() - kept and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files() - kept
    assert table.count() == 7
    assert spark.conf.get(DROP_SHUFFLES) == setting


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def groups(texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(lower(t))
        sets[i] = {tuple(w[p : p + 5]) for p in range(len(w) - 4)} or ({tuple(w)} if w else set())
    holders, root = defaultdict(set), {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        near = defaultdict(int)
        for s in sets[i]:
            for j in holders[s]:
                near[j] += 1
            holders[s].add(i)
        for j, common in near.items():
            if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


def check_groups(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs).collect()}
    wanted = groups(texts)
    assert found == wanted
    return sum(i != c for i, (_, c) in wanted.items())


def test_groups_of_documents(spark, sf001):
    assert check_groups(table(spark, sf001)) > 20


def test_groups_at_the_edge_of_similarity(spark):
    """Copies with so many changed words that some links hold and others just fail, in sets of all sizes."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD_TEXTS)
    for n in (5, 6, 7, 8, 9, 12, 20, 40, 80, 200, 700):
        base = random_text(rng, words, n).split()
        for _ in range(30):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + n // 25)):
                copy[rng.randrange(n)] = rng.choice(words)
            texts.append(" ".join(copy[rng.randrange(0, 1 + n // 12) :]))
    rng.shuffle(texts)
    assert check_groups(documents(spark, texts)) > 100


def test_groups_with_a_passage_in_every_document(spark):
    """A frequent passage makes up most of each text, so its shingles must be indexed."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(2000)]
    shared = random_text(rng, words, 120)
    texts = [f"{random_text(rng, words, rng.randrange(4, 45))} {shared}" for _ in range(80)]
    assert check_groups(documents(spark, texts)) > 10


def test_links_between_classes_that_do_not_link_with_the_typical_one(spark):
    """Every link of an outside class is among the pairs, and most other pairs are not."""
    rng = random.Random(5)
    base = list(range(120))
    sets = [base]
    for i in range(12):
        family = rng.sample(base, rng.randrange(70, 110)) + [1000 * (i + 1) + j for j in range(rng.randrange(30))]
        for _ in range(6):
            new = [rng.randrange(10**6, 10**9) for _ in range(rng.randrange(12))]
            sets.append(rng.sample(family, len(family) - rng.randrange(15)) + new)
    rows = spark.createDataFrame([(i, len(s), s) for i, s in enumerate(sets)], "class long, size long, shingles array<long>")

    def link(a, b):
        common = len(set(sets[a]) & set(sets[b]))
        return 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common)

    near = [i for i in range(1, len(sets)) if link(0, i)]
    label = spark.createDataFrame([(i, 0) for i in [0, *near]], "class long, component long")
    compared = spark.createDataFrame([(0, i) for i in range(1, len(sets))], "typical long, class long")
    found = {tuple(r) for r in pairs_by_difference(differences(compared, rows), label).collect()}
    apart = [(a, b) for a in range(1, len(sets)) for b in range(a + 1, len(sets)) if not (a in near and b in near)]
    wanted = {pair for pair in apart if link(*pair)}
    assert len(wanted) > 50 and any(a in near or b in near for a, b in wanted)
    assert wanted <= found and len(found) < len(apart) / 2


def test_counted_shingles_are_not_written(spark):
    """Only the sets that can link are written; made-up documents with words of their own link with nothing."""
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    files = lambda: set(glob.glob(f"{root}/harrow-*/*.parquet"))
    earlier = files()
    texts = [" ".join(f"w{i}x{j}" for j in range(2000)) for i in range(20)]
    assert similar_groups(documents(spark, texts)).where("component_id = doc_id").count() == 20
    assert sum(map(os.path.getsize, files() - earlier)) < 20 * 2000


def test_groups_with_missing_keys(spark):
    found = similar_groups(documents(spark, ["a b", "a b", "a b", None], [None, 4, 7, 8])).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(None, None), (4, 4), (7, 4), (8, 8)}
    assert similar_groups(documents(spark, [])).count() == 0


# --- fingerprints ------------------------------------------------------------------------


def test_fingerprints_estimate_likeness_and_containment(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    part, rest = random_text(rng, words, 2000), random_text(rng, words, 6000)
    marked = fingerprint(documents(spark, [part, f"{part} {rest}", rest, part, *ODD_TEXTS]))
    prints = {r["doc_id"]: r["fingerprint"] for r in marked.collect()}
    assert prints[0] == prints[3] and prints[4] == prints[5] == ""
    pairs = spark.createDataFrame([(prints[a], prints[b]) for a, b in ((0, 1), (0, 2), (0, 3), (4, 5), (4, 0))], "a string, b string")
    found = pairs.select(likeness(F.col("a"), F.col("b")), containment(F.col("a"), F.col("b"))).collect()
    assert found[0][0] == pytest.approx(0.25, abs=0.05) and found[0][1] > 0.98
    assert found[1][0] < 0.01 and found[2][0] == 1 and found[3] == (1, 0) and found[4] == (0, 0)


def test_fingerprints_keep_the_hashes_below_the_bound(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    pairs = [("", "one two"), ("one two", "one two"), (None, ""), ("a b c d e", "a b c d f")]
    for n in list(range(6, 30)) * 4:
        text = random_text(rng, words, n).split()
        pairs.append((" ".join(text), " ".join(text[: n - n // 4] + random_text(rng, words, n // 4).split())))

    def shingles(text):
        found = (text or "").split()
        return {" ".join(found[p : p + 5]) for p in range(max(1, len(found) - 4))} - {""}

    # The fingerprint of a single shingle is its hash.
    single = spark.createDataFrame([(s,) for s in {s for pair in pairs for text in pair for s in shingles(text)}], "text string")
    hashes = {r["text"]: r["fingerprint"] for r in fingerprint(single).collect()}

    def kept(text):
        found = sorted(hashes[s] for s in shingles(text))
        return [h for h in found if h < "8" + "0" * 15] or found[:1]

    rows = spark.createDataFrame([(*pair, 1) for pair in pairs], "text string, other string, fingerprint int")
    errors = []
    for r in compare_with(rows, ["other"]).collect():
        a, b = kept(r["text"]), kept(r["other"])
        assert (r["fingerprint"], r["other_fingerprint"]) == (",".join(a), ",".join(b))
        assert r["other_likeness"] == pytest.approx(len({*a} & {*b}) / len({*a} | {*b}) if a or b else 1)
        x, y = shingles(r["text"]), shingles(r["other"])
        errors.append(abs(r["other_likeness"] - (len(x & y) / len(x | y) if x or y else 1)))
    # With one hash in two of a dozen shingles, theory expects a mean error of about 0.1.
    assert sum(errors) / len(errors) < 0.15
    assert compare_with(rows.limit(0), ["other"]).collect() == []
