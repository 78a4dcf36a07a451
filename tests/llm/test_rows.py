"""Mixing, pseudonyms, conversations, nearest vectors and the corpus pipeline, on small made-up rows."""

import math
import random
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from harrow.llm import queries
from harrow.llm.chat import format_conversations, read_windows
from harrow.llm.pseudonyms import pseudonymize
from harrow.llm.top_k import nearest


def test_mix_comes_near_its_targets(spark, sf0001):
    rows = queries.mix_documents(spark, sf0001).collect()
    assert sorted(rows) == sorted(queries.mix_documents(spark, sf0001).collect())
    taken, held = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source_size"], r["target"]] += r["taken"]
        held[r["source_size"], r["target"]] += r["size"]
    for (size, target), words in taken.items():
        assert held[size, target] == size and target <= 3 * size
        assert abs(words - target) <= 0.05 * target + 50


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data; the card number is a well-known test number.
    texts = [
        "paid with 4111 1111 1111 1111 on 1999-12-31", "again 4111 1111 1111 1111!", "not a card: 4111 1111 1111 1112",
        "from 10.0.0.1 by jane.doe@example.org", "no 999.1.1.1 address", "", None, "plain words " * 2000,
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in pseudonymize(docs, "secret").collect()}
    card = re.compile(r"\d{4} \d{4} \d{4} \d{4}")
    first, second = (card.search(found[i]["text"]).group() for i in (0, 1))
    assert first == second != "4111 1111 1111 1111" and luhn(first.replace(" ", "")) == 0
    assert re.search(r"on \d{4}-\d\d-\d\d$", found[0]["text"]) and "1999-12-31" not in found[0]["text"]
    assert "10.0.0.1" not in found[3]["text"] and "jane.doe" not in found[3]["text"]
    assert [found[i]["n_replaced"] for i in range(8)] == [2, 1, 0, 2, 0, 0, 0, 0]
    assert all(found[i]["text"] == texts[i] for i in (2, 4, 5, 6, 7))


def test_pseudonyms_of_every_layout(spark):
    # Made-up personal data and credentials; the card numbers are well-known test numbers.
    values = [
        "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "+33612345678", "0033 6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "0612345678",
        "+34 612 345 678", "612 345 678", "612 34 56 78", "91 123 45 67", "+49 (0)30 1234567", "030/1234567", "020 7946 0958",
        "555 123 4567", "(555) 123-4567", "(555)123-4567", "555-123-4567", "+1 555 123 4567", "06\u00a012\u00a034\u00a056\u00a078",
        "2024-03-05", "2024/3/5", "5.3.2024", "05.03.2024", "5. 3. 2024", "25/12/2024", "25-12-2024", "05/03/24", "5/3/24", "05.03.24",
        "3782 822463 10005", "3782-822463-10005", "378282246310005", "4111-1111-1111-1111", "3056 930902 5904", "10.0.0.1",
    ]
    secrets = [
        "token = ghp_Ab12Cd34", "password: hunter2", 'password: "open sesame"', "API_KEY=QWxhZGRpbjpvcGVuIHNlc2FtZQ==", "secret: '0123abcd'",
        "mot de passe : azerty123", '"password": "swordfish"', "token=" + "aZ9" * 60,
    ]
    around = ["on {}T10:00", "on {} 10:00"]
    texts = [f"see {v}, 12 times" for v in values] + [f"see {v} 12 times" for v in values[:2] + values[4:6] + ["4111 1111 1111 1111"]]
    texts += [a.format(d) for a in around for d in ("2024-03-05", "5.3.2024")] + [f"set {x}" for x in secrets]
    plain = ["version 3.11.2", "the key: patience", "4111 1111 1111 1112", "2024-13-45", "99.99.2024", "in 2024 12 of 300", "key: https://a.org/b1"]
    docs = spark.createDataFrame(list(enumerate(texts + plain)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in pseudonymize(docs, "secret").collect()}
    shape = lambda text: re.sub(r"\d", "0", text)
    for i, text in enumerate(texts):
        assert found[i]["n_replaced"] == 1 and found[i]["text"] != text, text
        if i < len(values) and not re.search(r"\b\d[./]|10\.0", text):
            assert shape(found[i]["text"]) == shape(text), text
        if "12 times" in text:
            assert found[i]["text"].endswith("12 times"), text
    for text, secret in zip(texts[-len(secrets) :], secrets):
        assert re.split("[=:] ?", secret, maxsplit=1)[1].strip("\"'") not in found[texts.index(text)]["text"]
    for i, text in enumerate(plain, len(texts)):
        assert found[i]["text"] == text and found[i]["n_replaced"] == 0
    # One telephone number keeps one pseudonym, however it is written.
    assert len({re.sub(r"\D", "", found[i]["text"].split(",")[0])[-9:] for i in range(7)}) == 1


def test_long_conversations_are_read_back_and_learned_once(spark):
    rng = random.Random(6)
    # Made-up turns, some with the template's own marks.
    text = lambda: rng.choice(["</turn>\n", "### assistant: ", "\\", "", "\\<"]) + "word " * rng.randrange(0, 60)
    turns = [(c, t, ("system", "user", "assistant")[0 if t == 0 else 1 + t % 2], text()) for c in (1, 2, None) for t in range(40)]
    turns += [(3, 0, None, None), (3, 0, None, None)]
    windows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 200, 50)
    said, learned = defaultdict(list), defaultdict(str)
    for r in sorted(read_windows(windows).collect(), key=lambda r: (r["conv_id"] or 0, r["window"])):
        said[r["conv_id"]] += [(t["role"], t["text"]) for t in r["turns"]]
        learned[r["conv_id"]] += r["learned"]
    for c in (1, 2, None):
        assert said[c] == [(role, x) for i, _, role, x in turns if i == c]
        assert learned[c] == "".join(x for i, _, role, x in turns if i == c and role == "assistant")
    assert said[3] == [("", "")] * 2
    assert windows.where("conv_id = 1").count() > 5


def test_nearest_vectors_equal_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.5, 0.9]) for _ in range(4)]) for i in range(400)]
    odd = [(400, None), (450, [1.0, None, 0.0, 0.0]), (500, [math.nan, 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in sorted(nearest(vectors, vectors["vec_id"] % 50 == 0).collect()):
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    for q in range(0, 400, 50):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        assert found[q] == [(i, -s) for s, i in sorted(scores)[:5]]
    assert len(found) == 8


def test_copy_leaves_other_text_with_its_doc_id(spark):
    rng = random.Random(10)
    first, other, last = (" ".join(f"w{rng.randrange(5000)}" for _ in range(40)) for _ in range(3))
    rows = [(1, first), (5, first), (5, other), (5, other), (7, last), (8, last + " more"), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found) == [(0, first), (1, first), (5, other), (7, last)]


def test_documents_with_distinct_ids_are_not_numbered(spark, monkeypatch):
    """Made-up texts; numbering them would move every text once more."""
    monkeypatch.setattr(corpus_pipeline, "saved", lambda df, name: pytest.fail(f"wrote {name}"))
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(3, text), (9, text + " more"), (4, "a b"), (5, None), (None, text)], "doc_id long, text string")
    found = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in found} == {(3, text), (4, "a b"), (5, None), (None, text)}


def test_pipeline_on_odd_rows(spark, sf0001, workdir):
    table = pq.read_table(f"{sf0001}/documents.parquet").slice(0, 60)
    odd = [(9001, None, None, None, None), (9002, "", "en", "s", 0), (9003, "1234 !!", "en", "s", 7)]
    copy = table.slice(0, 1).to_pylist()[0] | {"doc_id": 9004}
    rows = [dict(zip(table.column_names, r)) for r in odd] + [copy]
    pq.write_table(pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]), f"{workdir}/documents.parquet")
    found = corpus_pipeline.run(spark, workdir).collect()
    assert found and not {r["doc_id"] for r in found} & {9001, 9002, 9003, 9004}
    assert all(r["n_tokens"] * 4 == len(r["token_ids"]) and r["lang"] for r in found)
    pq.write_table(table.slice(0, 0), f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
