"""Secrets in texts.  All credentials here are made up for the tests."""

import math
import re
from itertools import combinations

from pyspark.sql import functions as F

from harrow.llm import queries
from harrow.llm.credentials import GuessCost, character_guesses, find_secrets

WORDS = ["the", "pass", "word", "password", "dragon", "changeme"]
PLAIN_FORMS = {
    "assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|secret|token|TOKEN|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
SHORTEST = {"assign": 8, "access": 16, "hex": 32}


def plain_spans(text):
    found = []
    for place, (kind, form) in enumerate(PLAIN_FORMS.items()):
        for m in re.finditer(form, text):
            if len(m[2] if kind == "assign" else m[0]) >= SHORTEST[kind]:
                found.append((m.start(), place, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_fixed_forms_equal_plain_search(spark):
    texts = [
        None, "", "é " * 40 + "token = abcdefgh1 \U0001f600 passwd:'x_y-z.1234'", "token: short", "token=secret: abcdefghijk",
        "token: secret: abcdefghijk", "AKIA1234 AKIAABCDEFGHIJKL AKIAABCDEFGHIJK", "0123456789abcdef" * 2 + "g", "f" * 31,
        "toKen = abcdefghijk", 'Password" :  "Zm9vYmFyYmF6"', "secret=" + "0a" * 30_000, "AKIA" + "AKIA" * 9,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("secrets", F.lit(1))
    for r in find_secrets(docs, WORDS).collect():
        fixed = [(s["kind"], s["start"], s["end"]) for s in r["secrets"] if s["kind"] != "strong"]
        assert fixed == plain_spans(texts[r["doc_id"]] or ""), texts[r["doc_id"]]


def test_hard_values_in_context_are_found_and_plain_ones_left(spark):
    hard = ['passphrase: "xK9#mQ2$vL"', "Authorization: Bearer q7Zp0TtW3vLm", "pwd => Hq!7zR#p2Vx", "contraseña: 7hG$kq92LmZ"]
    plain = ["password: changeme", "the pwd: dragon", "clave: 12/05/1987", "passphrase: qwertyuiop", "auth key: aaaaaaaaaaaaaaaaaaaaaaaaa"]
    docs = spark.createDataFrame(list(enumerate(hard + plain)), "doc_id long, text string")
    for r in find_secrets(docs, WORDS).collect():
        strong = [r["text"][s["start"] : s["end"]] for s in r["secrets"] if s["kind"] == "strong"]
        assert len(strong) == (r["doc_id"] < len(hard)), r["text"]
        assert all(re.search(r"\d", value) and " " not in value and '"' not in value for value in strong)


def test_cost_of_words_equals_trying_every_segmentation():
    cost = GuessCost(WORDS)
    ranks = {w: math.log10(i) for i, w in enumerate(WORDS, 2)}
    # Letters far apart on the keyboard, so that only words and single characters count.
    for value in ("passwordpass", "thexdragon", "wordxpasswordx", "password", "pass-word"):
        cheapest = math.inf
        for n in range(len(value)):
            for cuts in combinations(range(1, len(value)), n):
                parts = [value[a:b] for a, b in zip((0, *cuts), (*cuts, len(value)))]
                if all(len(p) == 1 or p in ranks for p in parts):
                    cheapest = min(cheapest, sum(ranks.get(p, character_guesses(p)) for p in parts))
        assert math.isclose(cost(value), cheapest), value
    assert cost("") == 0
    assert cost("Dragon") > cost("dragon") and cost("dr4gon") > cost("dragon")
    assert cost("dragondragondragon") < cost("dragon") + 1


def test_query_reads_every_document_of_the_odd_rows(spark, odd):
    rows = queries.scan_for_secrets(spark, odd).collect()
    texts = [r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    assert len(rows) == len(texts)
    assert sum(r["n_assign"] + r["n_access"] + r["n_hex"] for r in rows) == sum(len(plain_spans(t or "")) for t in texts)


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "text string"), []).collect() == []
