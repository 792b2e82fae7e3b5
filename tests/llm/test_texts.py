"""Operators that judge or score single texts, against plain Python on small rows."""

import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from ratewise.llm import lattice_lm, quality, secrets, url_rules

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_quality_counts_and_verdicts(corpus):
    prose = "The cat and the dog of the house went to a river in the valley with all of their friends and it was good. "
    rows = [(1, prose), (2, prose * 3), (3, None), (4, "# $ " * 20 + prose), (5, "a\na\n \n" + prose), (6, "qx vb zr " * 3 + " ".join(f"k{i}" for i in range(60)))]
    got = {r.doc_id: r.quality for r in quality.with_quality(corpus(rows)).collect()}
    assert {i: q.kept for i, q in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: True, 6: False}
    assert got[2].n_repeat_words == got[2].n_words == 72 and got[1].n_repeat_words == 0
    assert got[4].n_symbols == 40 and got[5].n_dup_lines == 1 and got[3].n_words == 0
    assert got[1].word_chars == len(prose.replace(" ", ""))


def test_longest_fitting_url_rule_decides(spark):
    urls = ["http://A.b.NET/en/x?q", "http://net", "https://b.net/", "ftp://net.org/fr/1", None, "no-scheme", "http://x.b.net/en/", "http://b.net/en", ""]
    rules = [("net", "/", "block"), ("b.net", "/en/", "allow"), ("x.b.net", "/en", "block"), (None, "/", "block")]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id BIGINT, url STRING, digest STRING")
    parts = url_rules.with_host_and_path(pages)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(parts, spark.createDataFrame(rules, url_rules.RULE_SCHEMA)).collect()}
    assert got[0] == ("a.b.net", "/en/x", "b.net/en/", "allow")
    assert got[1] == ("net", "", None, "allow") and got[2][2:] == ("net/", "block")
    assert got[6][2:] == ("x.b.net/en", "block") and got[7][2:] == ("net/", "block")
    assert got[4][:2] == got[5][:2] == got[8][:2] == ("", "") and len(got) == len(urls)
    nothing = url_rules.judge_urls(parts, spark.createDataFrame([], url_rules.RULE_SCHEMA))
    assert {r.verdict for r in nothing.collect()} == {"allow"}


def test_url_rules_equal_trying_every_rule(spark):
    draw = random.Random(10)
    hosts, paths = ["a.com", "b.a.com", "com", "xa.com", "c.b.a.com", "a", ""], ["/", "/x", "/x/", "/x/y", "", "/z" * 400]
    rules = list({(h, p): (h, p, draw.choice(["allow", "block"])) for h in hosts for p in paths if draw.random() < 0.5}.values())
    urls = [(i, f"http://{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', 'y', '/q', 'z' * 5000])}", "mine") for i in range(200)]
    pages = url_rules.with_host_and_path(spark.createDataFrame(urls, "page_id BIGINT, url STRING, match STRING"))
    table = spark.createDataFrame(rules, url_rules.RULE_SCHEMA)
    rows = url_rules.judge_urls(pages, table).collect()
    assert len(rows) == len(urls) and url_rules.judge_urls(pages.limit(0), table).count() == 0
    for r in rows:
        fits = [
            (len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith(f".{h}") and h) and r.path.startswith(p)
        ]
        best = max(fits, default=(0, 0, 0, None, "allow"))
        assert (r.rule, r.verdict, r.match) == (best[3], best[4], "mine"), r.url[:60]


def test_lattice_sums_all_segmentations():
    processor = lattice_lm._processor(PIECES)
    draw = random.Random(1)
    weights = [math.log(draw.uniform(1e-5, 1e-3)) for _ in range(processor.vocab_size())]
    lattice = lattice_lm.Lattice(PIECES, __import__("numpy").array(weights))
    known = {processor.id_to_piece(i): w for i, w in enumerate(weights) if not processor.is_byte(i) and not processor.is_control(i)}

    def total(text):
        return 1.0 if not text else sum(math.exp(known[text[:n]]) * total(text[n:]) for n in range(1, len(text) + 1) if text[:n] in known)

    for word in ("the", "water", "banana"):
        assert lattice.log_probability(word) == pytest.approx(math.log(total("▁" + word)))
    assert math.isfinite(lattice.log_probability("\U0001f9ff"))


def test_held_out_text_of_the_same_kind_scores_higher(corpus, odd_rows):
    draw = random.Random(4)
    words = "river stone walks under green morning light quiet water garden".split()
    rows = [(i, " ".join(draw.choices(words, k=40))) for i in range(60)] + [(100, "zqx vkjw " * 20)]
    scored = {r.doc_id: r for r in lattice_lm.score_documents(corpus(rows), F.col("doc_id") >= 50, PIECES).collect()}
    assert scored[55].score / scored[55].n_tokens > scored[100].score / scored[100].n_tokens + 1
    assert scored[55].n_tokens == scored[55].n_known == 41 and scored[100].n_known == 1 and scored[1].train_tokens == 50 * 41
    odd = lattice_lm.score_documents(corpus(odd_rows), F.col("doc_id") == 5, PIECES).collect()
    assert len(odd) == len(odd_rows) and all(math.isfinite(r.score) for r in odd)
    assert lattice_lm.score_documents(corpus([]), F.lit(False), PIECES).count() == 0


def test_secrets_by_pattern_and_by_model(corpus, odd_rows):
    # All keys and passwords here are made up for the test.
    draw = random.Random(6)
    prose = lambda n: " ".join(draw.choices("the river and a stone were under green light".split(), k=n))
    key = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    rows = [(i, f"{prose(30)} password={key(18)} {prose(30)}" if i % 2 else prose(60)) for i in range(400)]
    model = secrets.fit(corpus(rows))
    right = 0
    for _ in range(100):
        text = f"{prose(20)} password={key(18)} {prose(20)}"
        marked = secrets.decode(model, secrets._shapes_of(text.encode().split()))
        right += marked.tolist() == [0] * 20 + [1] + [0] * 20
    assert right >= 95
    text = 'é token = "abcdefgh1" secret:short AKIA' + "A1" * 8 + " " + "0f" * 16
    spans = corpus([(1, text), *odd_rows]).select("doc_id", secrets.secret_spans(F.col("text"), model).alias("s")).collect()
    found = [(s.kind, s.start, s.end) for s in spans[0].s if s.kind != "model"]
    assert found == [("assign", 2, 20), ("access", 35, 55), ("hex", 56, 88)] and re.match("token", text[2:])
    assert len(spans) == len(odd_rows) + 1
    assert secrets.find_secrets("nothing here", secrets.fit(corpus([]))) == []


def test_the_model_finds_secrets_that_no_pattern_knows(corpus):
    # All keys and passwords here are made up for the test.
    draw = random.Random(16)
    plain = "the river and a stone were under green light 2024-05-11 iPhone14 COVID-19 1,234 http://a.example/x1 ab12@example.org".split()
    prose = lambda n: " ".join(draw.choices(plain, k=n))
    key = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    rows = [(i, f'{prose(30)} token = "{key(40)}" {prose(30)}' if i % 3 == 0 else prose(60)) for i in range(600)]
    model = secrets.fit(corpus(rows))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    found = wrong = 0
    for _ in range(100):
        secret = draw.choice(["ghp_", "sk_live_", "", "xoxb-"]) + "".join(draw.choices(letters, k=32))
        text = f"{prose(20)} {secret} {prose(20)}"
        spans = [text[a:b] for a, b, _ in secrets.find_secrets(text, model)]
        found += secret in spans
        wrong += len([x for x in spans if x != secret])
    assert found >= 80 and wrong <= 5, (found, wrong)  # a key of letters only looks unlike all it has learned


def test_pattern_spans_equal_a_plain_search(spark):
    # Made-up assignments and keys, cut at random places.
    draw = random.Random(12)
    parts = ["password", "PassWd", "api_key", "apikey", "token", "secret", "=", ":", " ", '"', "'", "abcdefgh", "A1b2", "AKIA", "ABCD1234", "0123abcd" * 4, "é", "\n", "x"]
    kinds = {
        "assign": (r"""(?:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 8),
        "access": (r"(AKIA[A-Z0-9]+)", 0, 16),
        "hex": (r"([0-9a-f]+)", 0, 32),
    }
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        wanted = []
        for kind, (pattern, flags, least) in kinds.items():
            wanted += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text, flags) if len(m[1]) >= least]
        assert secrets.pattern_spans(text) == sorted(wanted, key=lambda s: (s[0], list(kinds).index(s[2])))
