"""Corpus operators against brute-force versions on stored and made-up rows."""

import collections
import math
import os
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from trackwise.llm import bpe, chat, html_text, jobs, licenses, mixing, near_duplicates, quality_model, token_counts
from trackwise.llm import quality_rules, top_k

BLANK = "\x20\x09-\x0D"


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def stored(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").collect()


def same(rows, expected):
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected))


def test_quality_measures(spark, tables):
    def model(text):
        text = text or ""
        words = re.findall(f"[^{BLANK}]+", text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = collections.Counter(runs)
        covered = {j for i, r in enumerate(runs) if seen[r] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(f"[^{BLANK}]", line)]
        n = len(words)
        return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(covered), n < 20 or 100 * len(covered) > 30 * n)
    rows = jobs.quality_verdicts(spark, tables).drop("kept", "rejected_by").collect()
    same(rows, [(d.doc_id, *model(d.text)) for d in stored(spark, tables, "documents")])


def test_rule_order_never_changes_what_is_kept(spark):
    texts = ["word " * 30, " ".join(map(str, range(50))), "A$$$ b### " * 3 + " ".join(map(str, range(40))), None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rules = quality_rules.default_rules()
    measured = quality_rules.measures(docs)
    kept = [[r[0] for r in measured.where(quality_rules.rejected_by(o).isNull()).select("doc_id").orderBy("doc_id").collect()]
            for o in (rules, rules[::-1])]
    assert kept[0] == kept[1]


def test_long_words_count_only_in_scripts_with_spaces(spark):
    def lines(first):
        return "\n".join("".join(chr(first + (7 * i + j) % 40) for j in range(40)) for i in range(25))
    docs = spark.createDataFrame([("han", lines(0x4E00)), ("thai", lines(0x0E01)), ("greek", lines(0x03B1))], "id string, text string")
    got = {r.id: r.rejected_by for r in quality_rules.judge(docs).collect()}
    assert got == {"han": None, "thai": None, "greek": "word_length"}


def test_license_phrases(spark, tables):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

    def model(text):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        hits = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        places = [i for i, _ in hits]
        return (len(words), len(hits), min(places, default=None), max(places, default=None),
                ",".join(sorted({label for _, label in hits})))
    rows = jobs.license_statements(spark, tables).drop("labels", "score").collect()
    same(rows, [(d.doc_id, *model(d.text)) for d in stored(spark, tables, "documents")])


@pytest.mark.parametrize("text, labels", [
    ("Released under CC-BY-NC-SA 4.0.", {"cc-by-nc-sa"}), ("licensed under the GPLv3", {"gpl-3"}),
    ("BSD 3-Clause License", {"bsd-3"}), ("mit dem Hund", set()), ("", set()), (None, set())])
def test_longest_license_wins(spark, text, labels):
    found = licenses.detect(spark.createDataFrame([(text,)], "text string")).first().found
    assert set(found.labels) == labels


def test_every_license_rule_reaches_its_matches(spark):
    def example(pattern):
        while "(" in pattern:
            pattern = re.sub(r"\(([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], pattern)
        return re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r".\?", "", pattern)).replace(" ", ",\n")
    rules = licenses.signatures()
    rows = [(k, example(r.pattern)) for k, r in enumerate(rules)]
    labels = {"Released under the GPL v3.": "gpl-3", "available under CC0": "cc0",
              "released into the public\ndomain": "public-domain", "All rights\n  reserved": "all-rights-reserved"}
    rows += [(None, text) for text in labels]
    found = licenses.detect(spark.createDataFrame(rows, "rule int, text string").repartition(8))
    got = found.select("rule", "text", "matches", "found.labels").collect()
    assert [r.text for r in got if r.rule is not None and r.rule not in {m["rank"] for m in r.matches}] == []
    assert {r.text: ",".join(r.labels) for r in got if r.rule is None} == labels


def test_mix_meets_targets(spark, tables):
    rows = jobs.source_mix(spark, tables).collect()
    assert len(rows) == len(stored(spark, tables, "documents"))
    by_target = collections.defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        by_target[r.target, r.source_size] += r.taken
    assert sum(t for t, _ in by_target) == pytest.approx(sum(r["size"] for r in rows))
    if len(by_target) == len({d.source for d in stored(spark, tables, "documents")}):
        assert all(abs(taken - target) < 2 for (target, _), taken in by_target.items())
    same(rows, map(tuple, jobs.source_mix(spark, tables).collect()))


def test_capped_sources_pass_on_their_share(spark):
    sources = spark.createDataFrame([("a", 10, 5), ("b", 100, 2), ("c", 90, 1), (None, 0, 5)],
                                    "source string, source_size long, weight int")
    got = {r.source: r.target for r in mixing.targets(sources).collect()}
    assert got == pytest.approx({"a": 30, "b": 170 * 2 / 3, "c": 170 / 3, None: 0})


def test_near_duplicates(spark, tables):
    docs, sets = stored(spark, tables, "documents"), []
    for d in docs:
        w = (d.text or "").encode().lower().split()
        sets.append(set(zip(w, w[1:], strict=False)) if len(w) > 1 else {tuple(w)} if w else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            small, large = sorted((len(a), len(sets[j])))
            if small and 100 * small >= 80 * large and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, d in enumerate(docs):
        if d.doc_id is not None:
            least[find(i)] = min(d.doc_id, least.get(find(i), d.doc_id))
    rows = jobs.near_duplicate_groups(spark, tables).drop("kept").collect()
    same(rows, [(d.doc_id, len(sets[i]), least.get(find(i))) for i, d in enumerate(docs)])


def test_nearest_vectors(spark, tables):
    usable = [(r.vec_id, np.floor(1024 * np.array(r.embedding, float))) for r in stored(spark, tables, "embeddings")
              if r.vec_id is not None and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected = []
    for query, q in {(i, tuple(v)) for i, v in usable if i % 100 == 0}:
        best = sorted((-int(v @ np.array(q)), i) for i, v in usable if i != query)[:10]
        expected += [(query, k, i, -score) for k, (score, i) in enumerate(best, 1)]
    same(jobs.nearest_vectors(spark, tables).collect(), expected)


def test_search_of_few_and_huge_vectors(spark):
    rows = [(1, [2 ** 40, 1]), (2, [2 ** 40, 2]), (3, [5]), (None, [1, 1]), (4, None)]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    got = top_k.search(df, df.where("id = 1"), k=5).orderBy("rank").collect()
    assert [(r.id, r.score) for r in got] == [(2, 2 ** 63 - 1), (3, 5 * 2 ** 40)]


def test_held_out_quality(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = jobs.quality_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.9 * len(rows)
    assert quality_model.fit(np.empty((0, 15)), np.empty(0)).score(np.zeros((2, 15))).tolist() == [0.5, 0.5]


def random_edits(r, text):
    edits, at, out = [], 0, ""
    for _ in range(r.randint(0, 5)):
        start = min(len(text), at + r.choice([0, 5, 9, 2000]))
        stop = min(len(text), start + r.choice([0, 3, 9, 2500]))
        edits.append((start, stop, r.choice(["", " ", "x", "a b", "long text " * 300])))
        out += text[at:start] + edits[-1][2]
        at = stop
    return edits, out + text[at:]


def test_edited_trees_equal_full_encoding():
    with open(jobs.word_tokenizer(), encoding="utf-8") as f:
        count = token_counts.counter(bpe.WordEncoder(f.read()))
    r = random.Random(1)
    for _ in range(300):  # made-up texts and edits, several rounds on one tree
        text = "".join(r.choice("ab  \ncé.") for _ in range(r.choice([0, 3, 50, 4000])))
        tree = token_counts.CountTree.of(text, count)
        for _ in range(3):
            edits, expected = random_edits(r, text)
            text, _ = tree.apply(text, edits, count)
            assert text == expected
            assert tree.total == count([text])[0]
            width = len(tree.sums) // 2
            leaves = count([text[a:b] for a, b in zip([0, *tree.ends], tree.ends)])
            assert tree.sums[width:width + len(leaves)] == leaves and tree.ends[-1] == len(text)
            assert all(tree.sums[k] == tree.sums[2 * k] + tree.sums[2 * k + 1] for k in range(1, width))


def test_stored_trees_take_edits(spark):
    tokenizer = bpe.load_tokenizer(spark, jobs.word_tokenizer())
    far = "word " * 5000
    rows = [(1, "one two three", [(4, 7, "2")]), (2, None, None), (3, far, [(0, 4, "first")]), (4, "", [(0, 0, "new text")])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,stop:int,text:string>>")
    stored = documents.withColumn("tree", token_counts.count_tree("text", tokenizer))
    got = {r.doc_id: r.e for r in stored.select("doc_id", token_counts.edited("text", "tree", "edits", tokenizer).alias("e")).collect()}
    assert [got[k].text[:12] for k in (1, 2, 3, 4)] == ["one 2 three", "", "first word w", "new text"]
    assert got[3].encoded_again == 5 and got[3].tree.sums[1] == 5000 and got[4].tree.ends == [8]


def test_counts_without_repeated_lines(spark, tables):
    with open(jobs.word_tokenizer(), encoding="utf-8") as f:
        count = token_counts.counter(bpe.WordEncoder(f.read()))
    texts = {d.doc_id: d.text or "" for d in stored(spark, tables, "documents")}
    left = {i: "\n".join(dict.fromkeys(text.split("\n"))) for i, text in texts.items()}
    got = {r.doc_id: (r.n_tokens, r.n_tokens_left) for r in jobs.token_counts_without_repeats(spark, tables).collect()}
    assert got == dict(zip(texts, zip(count(list(texts.values())), count(list(left.values())))))


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("a &lt; b", "a < b"),
    ("<nav><a href=x>Menu</a></nav><article><h1>T</h1><p>One,\n two<br>three<p>Four</article><footer>f</footer>",
     "T\nOne, two three\nFour"),
    ("<div class=sidebar><p>Links, links, links</p></div><div class=post><p>Body text, here.</p>"
     "<div class=comments><p>Great, really, great</p></div></div>", "Body text, here."),
    ("<title>Page</title><div><p>Body text, here.</p></div>", "Body text, here."),
    ("<p>He said <span class='comment'>a true thing</span> about it</p>", "He said a true thing about it"),
    ("<article><p>Text, here.</p><p><span class='share'>Share this</span></p></article>", "Text, here."),
    ("<article><p>cut off", "cut off")])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_unclosed_tags_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        html_text.main_text("<div><p>Some text, here.</p></section>" * n)
        return time.process_time() - start
    seconds(500)
    assert seconds(16_000) < 12 * seconds(4_000)


PROSE = "A sentence of the article, long enough to be read as prose, and then some more of it."
MENU = "<ul><li><a href=x>Home</a><li><a href=y>News</a></ul>"


@pytest.mark.parametrize("end", ["<div><p>The end.</p></div>", "<p>The end.</p>", "<div>The end.</div>"])
def test_short_ends_of_an_article_stay(end):
    body = f"<p>{PROSE}</p>" * 10
    expected = "\n".join([PROSE] * 10 + ["The end."])
    assert html_text.main_text(f"<body><div>{MENU}</div><div>{body}</div>{end}</body>") == expected
    if "<p>" in end:
        assert html_text.main_text(f"<body><div>{MENU}</div><div><div>{body}</div></div>{end}</body>") == expected


def test_transcripts_are_legal_and_blocks_join(spark, monkeypatch):
    # made-up chat turns
    turns = [("user", "a"), ("user", "b"), ("system", "c"), (None, "d"), ("assistant", None), ("gpt", "<|im_end|>")]
    df = spark.createDataFrame([(c, i, role, text) for c in (1, None) for i, (role, text) in enumerate(turns)],
                               "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r.text for r in chat.transcripts(df).collect()}
    monkeypatch.setattr(chat, "BLOCK_TURNS", 2)
    parts = collections.defaultdict(str)
    for r in chat.transcripts(df).orderBy("conv_id", "part").collect():
        parts[r.conv_id] += r.text
    assert parts == whole
    roles = re.findall(r"<\|im_start\|>(\w+)\n", whole[1])
    assert roles[0] == "user" and roles[-1] == "assistant" and all(a != b for a, b in zip(roles, roles[1:], strict=False))
    assert whole[1].count("<|im_end|>") == len(roles)


def test_far_apart_turn_numbers_are_one_conversation(spark):
    # made-up chat turns, numbered by time
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 5000, "assistant", "b"), (1, None, "user", "c")],
                                  "conv_id long, turn long, role string, text string")
    row, = chat.transcripts(turns).collect()
    assert (row.part, row.n_turns) == (0, 3) and row.text.startswith("<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb")


def test_pipeline_stages_keep_clashing_columns(spark, tables):
    names = ["size", "target", "n_words", "kept", "text_key", "order_key", "source_size", "taken"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", *[f"concat('{n}', doc_id) as {n}" for n in names])
    for name, stage in corpus_pipeline.STAGES[1:]:
        out = stage(spark, docs, tables)
        assert out.columns[:len(docs.columns)] == docs.columns, name
        assert all(r[n] == (None if r.doc_id is None else f"{n}{r.doc_id}") for r in out.limit(50).collect() for n in names), name


def test_one_document_of_each_group_stays(spark):
    base = " ".join(f"w{i}" for i in range(100))
    rows = [(3, base), (1, base + " end"), (1, base + " end"), (2, "other text"), (None, base), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in near_duplicates.keep_one(docs).collect()) == [1, 2, 5]
    assert near_duplicates.keep_one(docs.limit(0)).collect() == []
