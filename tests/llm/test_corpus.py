"""Corpus operators on small made-up documents, held against plain Python."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from innkeep.llm import (
    chat, components, contamination, host_rules, masked_model, mixing, repeats, secret_scan, similar_sets, token_lengths, toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, size long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain ones, copies, near copies, a shared passage, and odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    make = lambda n: rng.choices(vocabulary, k=n)
    base, passage = make(300), make(60)
    out = [" ".join(make(rng.randint(20, 120))) for _ in range(30)]
    out += [" ".join(base)] * 5
    for changes in (1, 2, 3, 5, 8, 12, 30):
        near = list(base)
        for _ in range(changes):
            near[rng.randrange(300)] = rng.choice(vocabulary)
        out.append(" ".join(near))
    out += ["\n".join([*make(15), " ".join(passage), *make(9)]) for _ in range(6)]
    out += [None, "", " \t\n", "one", "One", "two words", "a b c", "der " * 500, "x\n" * 40, " ".join(make(8_000)), "é" * 300]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 7 == 3 else f"s{i % 3}", len(t) if t else None, "own", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], None, "s0", 1, "own", 1)], DOCS).repartition(5)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect() if r["doc_id"] is not None}


def test_repeated_passages_match_brute_force(docs, texts):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        for k in range(len(words(text)) - 12):
            first.setdefault(tuple(words(text)[k : k + 13]), i)
    for i, text in enumerate(texts):
        own = words(text)
        keep = [True] * len(own)
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < i:
                keep[k : k + 13] = [False] * 13
        kept = [w for w, k in zip(own, keep, strict=True) if k]
        expected[i] = (len(own), len(own) - len(kept), " ".join(kept))
    assert by_id(repeats.remove_repeats(docs), "n_words", "n_removed", "kept_text") == expected
    assert any(removed for _, removed, _ in expected.values())


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_match_brute_force(docs, texts, shingle, percent):
    def shingles(text):
        own = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(own[i : i + shingle]) for i in range(len(own) - shingle + 1)} or ({tuple(own)} if own else set())

    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    expected = {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert by_id(similar_sets.similar_groups(docs, percent, shingle), "n_shingles", "component_id") == expected
    kept = similar_sets.one_of_each(docs, percent, shingle)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in enumerate(root) if i == r}


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (3, None), (3, None), (4, "f g h i j")]
    kept = similar_sets.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]


def test_an_unrelated_text_under_the_id_of_a_copy_stays(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e"), (2, "f g h i j"), (None, "a b c d e"), (None, "k l m n o"), (None, "k l m n o")]
    kept = similar_sets.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, "a b c d e"), (2, "f g h i j"), (None, "k l m n o")])


def test_stages_keep_columns_named_like_their_own(spark):
    names = ["_key", "_rows", "_found", "_leaks", "_before", "key", "found", "rows", "own", "own1", "extra", "a.b"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names)
    rows = [(i, f"text {i} " + " ".join(f"w{i}x{k}" for k in range(12)), "s", *names) for i in range(8)]
    docs = spark.createDataFrame(rows, schema)
    items = spark.createDataFrame([(1, "one item of a benchmark with words")], "item_id long, text string")
    for kept in (
        similar_sets.one_of_each(docs), secret_scan.mask_secrets(docs), contamination.keep_clean(docs, items), host_rules.keep_good(docs),
    ):
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == rows


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = spark.createDataFrame([*chain, *((100, 101 + i) for i in range(30)), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in components.components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 131)}}


def test_document_rules_match_brute_force(docs, texts):
    expected = {}
    for i, text in enumerate(texts):
        own, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        covered = {p for k in range(len(own) - 4) if windows[tuple(own[k : k + 5])] > 1 for p in range(k, k + 5)}
        failed = len(own) < 10 or 100 * len(covered) > 20 * len(own)
        expected[i] = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed)
    assert by_id(host_rules.judge(docs), *host_rules.COUNTS, "base_failed") == expected


def test_a_failing_host_is_dropped_with_its_good_pages(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good, None, "fine", 1, "own", 1) for i in range(40)]
    rows += [(100 + i, "no" if i else good, None, "poor", 1, "own", 1) for i in range(40)]
    rows += [(200, good, None, None, 1, "own", 1), (201, "no", None, "small", 1, "own", 1), (202, good, None, "small", 1, "own", 1)]
    kept = host_rules.keep_good(spark.createDataFrame(rows, DOCS))
    assert kept.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    assert {r["doc_id"] for r in kept.collect()} == {*range(40), 200, 202}


def test_small_hosts_that_are_no_worse_than_others_stay(spark):
    """Made-up hosts of one to four documents, each of which fails with the same chance."""
    rng = random.Random(12)
    rows = [(f"h{i}", rng.random() < 0.2, 0, 20) for i in range(3_000) for _ in range(rng.randint(1, 4))]
    rows += [("bad", i > 0, 0, 20) for i in range(60)]
    found = host_rules.host_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean, n_symbols long, n_words long"))
    assert [r["source"] for r in found.where("host_dropped").collect()] == ["bad"]


def test_targets_stop_at_two_passes_and_share_the_excess():
    targets = mixing.source_targets({"a": 100, "b": 1000, None: 1000})
    assert targets["a"] == 200
    assert targets["b"] == pytest.approx((3150 - 200) / 3) and targets[None] == pytest.approx((3150 - 200) * 2 / 3)
    assert sum(targets.values()) == pytest.approx(3150)
    assert mixing.source_targets({}) == {} and mixing.source_targets({"a": 0}) == {"a": 0}


def test_mix_comes_near_its_targets_in_disjoint_even_shards(spark):
    rows = [(i, "w " * (20 + i % 30), None, ["big", "big", "mid", None][i % 4], 1, "own", 1) for i in range(2_000)]
    docs = spark.createDataFrame(rows, DOCS).drop("size")
    placed = mixing.placements(docs, shard_words=8_000).collect()
    taken, shards = Counter(), Counter()
    for r in placed:
        assert len(r["shards"]) <= 2
        taken[r["source"]] += r["size"] * len(r["shards"])
        shards.update(r["shards"])
    for r in placed:
        assert abs(taken[r["source"]] - r["target"]) <= 60
    assert len(shards) == 13 and max(shards.values()) < 1.3 * min(shards.values())
    again = {(r["doc_id"], tuple(r["shards"])) for r in mixing.placements(docs, shard_words=8_000).collect()}
    assert again == {(r["doc_id"], tuple(r["shards"])) for r in placed}
    assert mixing.mix(docs, shard_words=8_000).count() == sum(shards.values())


def test_mix_keeps_columns_named_like_its_own(spark):
    rows = [(i, "a b c", "s", 10 * i, "mine", "mine") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, target string, shard string")
    mixed = mixing.mix(docs)
    assert mixed.columns == ["doc_id", "text", "source", "size", "target", "copy", "shard"]
    taken = mixed.collect()
    assert taken and all((r["size"], r["target"]) == (10 * r["doc_id"], "mine") for r in taken)


def test_reordered_benchmark_items_are_found(spark, docs):
    items = [f"question{i} " + " ".join(f"t{i}x{k}" for k in range(29)) for i in range(4)]
    one, two = items[1].split(), items[2].split()
    planted = {
        900: "before " + items[0] + " after", 901: " ".join(one[15:] + ["between"] * 9 + one[:15]).upper(),
        902: " ".join(two[:12]), 903: "nothing of it",
    }
    found = contamination.with_leaks(
        docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(planted.items()), "doc_id long, text string")),
        spark.createDataFrame([*enumerate(items), (8, None), (9, "too short"), (10, "")], "item_id long, text string"),
    )
    leaks = {r["doc_id"]: [x["item_id"] for x in r["_leaks"]] for r in found.collect() if r["_leaks"]}
    assert leaks == {900: [0], 901: [1]}


def test_tiles_take_the_longest_run_first():
    # Runs of 7 and 5 common words that overlap in the item by two.
    seeds = lambda at, codes: contamination.Seeds(np.array(at), np.array(codes, np.uint64))
    assert contamination.tiles(seeds([10, 11, 12, 40], [1, 2, 3, 4]), seeds([0, 1, 2, 5], [1, 2, 3, 4])) == [(10, 0, 7)]
    assert contamination.tiles(seeds([10, 40], [1, 4]), seeds([0, 5], [1, 4])) == [(10, 0, 5), (40, 5, 5)]


def plain_cover(doc, item):
    """Words of ``item`` that greedy tiling covers, by comparing all places."""
    doc, item, covered = list(doc), list(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] is not None and doc[i + n] == item[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < contamination.PIECE:
            return covered
        covered += n
        doc[i : i + n], item[j : j + n] = [None] * n, [None] * n


def test_covered_words_match_plain_tiling(spark):
    """Texts of few different words, so that pieces repeat and overlap."""
    rng = random.Random(11)
    pieces = [rng.choices("abc", k=rng.randint(4, 9)) for _ in range(6)]
    make = lambda n: [w for _ in range(n) for w in rng.choice(pieces)]
    docs, items = {i: make(rng.randint(1, 7)) for i in range(40)}, {i: make(rng.randint(1, 4)) for i in range(12)}
    table = lambda texts, key: spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], f"{key} long, text string")
    found = contamination.with_leaks(table(docs, "doc_id"), table(items, "item_id"))
    got = {(r["doc_id"], x["item_id"]): x["covered"] for r in found.collect() for x in r["_leaks"]}
    cover = {(d, i): plain_cover(docs[d], items[i]) for d in docs for i in items}
    assert got == {k: n for k, n in cover.items() if n and n >= contamination.COVERAGE * len(items[k[1]])}


def test_a_million_repeated_words_are_searched_in_bounded_memory():
    block = contamination._Block([1, 2], ["ha " * 400, "ha ho " * 300])
    texts = pa.array(["ha " * 1_000_000, "ho ha " * 500_000])
    tracemalloc.start()
    leaks = block.leaks(texts, contamination.COVERAGE)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [[(x["item_id"], x["covered"]) for x in found] for found in leaks] == [[(1, 400)], [(2, 600)]]
    assert peak < 1e9


def test_toxicity_is_learned_and_held_out(spark):
    """Made-up insults: one word alone, and one that insults only with a group's name."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(1_500):
        own, toxic = [f"word{rng.randrange(300)}" for _ in range(40)], i % 5 == 0
        own.insert(rng.randrange(40), "blarg" if toxic else "hello")
        rows.append((i, " ".join(own)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (9_001, None), (9_002, "")], "doc_id long, text string")
    held = {r[0] for r in docs.where(toxicity.held_out()).select("doc_id").collect()}
    model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    right = [(scores[i] >= toxicity.TOXIC) == bool(t) for i, t in labels if i in held]
    assert len(right) > 400 and sum(right) / len(right) > 0.98
    assert all(0 <= s <= 1 for s in scores.values()) and scores[9_001] == scores[9_002] < toxicity.TOXIC
    nothing = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["score"] for r in toxicity.score(docs, nothing).collect()} == {0.5}


def test_pairs_of_terms_count_more_than_both():
    rng = np.random.default_rng(0)
    texts, toxic = [], []
    for _ in range(3_000):
        a, b = rng.random(2) < 0.5
        texts.append(np.array([5, *([1] if a else []), *([2] if b else [])]))
        toxic.append(float(a and b))
    model = toxicity.fit(texts, np.array(toxic))
    scores = model.scores(3, np.array([0, 1, 2, 2]), np.array([1, 2, 1, 2]))
    assert scores[2] > 0.7 > 0.3 > max(scores[:2])


def test_many_insults_and_groups_are_toxic_only_together():
    """Made-up terms: 20 insults and 20 groups, each harmless without the other kind."""

    def documents(n, seed):
        rng = np.random.default_rng(seed)
        texts, toxic = [], []
        for _ in range(n):
            insult, group = rng.random(2) < 0.4
            terms = {*rng.integers(1_000, 3_000, 30), *([rng.integers(0, 20)] if insult else []), *([rng.integers(20, 40)] if group else [])}
            texts.append(np.array(sorted(terms)))
            toxic.append(float(insult and group))
        return texts, np.array(toxic)

    model = toxicity.fit(*documents(4_000, 1))
    texts, toxic = documents(2_000, 2)
    flagged = model.scores(len(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)) >= toxicity.TOXIC
    assert flagged[toxic > 0].mean() > 0.95 and flagged[toxic == 0].mean() < 0.01


def test_secrets_are_masked_and_card_numbers_stay(spark):
    """Made-up credentials and numbers."""
    rng = random.Random(2)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    keys = [key() for _ in range(60)]
    rows = [(i, f'set the token = "{k}" and go on') for i, k in enumerate(keys)]
    rows += [(100 + i, f"pay with {rng.randrange(10**15, 10**16)} today") for i in range(60)]
    docs = spark.createDataFrame([*rows, (500, None), (501, ""), (None, rows[0][1])], "doc_id long, text string")
    masked = secret_scan.mask_secrets(docs)
    out = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert masked.count() == docs.count()
    assert all(out[i] == 'set the token = "[secret]" and go on' for i in range(60)) and out[None] == out[0]
    assert all(out[i] == text for i, text in rows[60:]) and out[500] is None and out[501] == ""


def test_short_and_unusual_passwords_are_masked(spark):
    """Made-up passwords and numbers."""
    values = ["hunter2024", "qwPzxRtLmK", "a!b.c@d&e9", "x7"]
    rows = [(i, f'login with password = "{values[i % 4]}" here') for i in range(80)] + [(80 + i, f"login with password={values[i % 4]}, then") for i in range(40)]
    rows += [(200 + i, f"pay with {10**15 + 7919 * i} today") for i in range(60)]
    out = by_id(secret_scan.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert {out[i][0] for i in range(80)} == {'login with password = "[secret]" here'}
    assert {out[i][0] for i in range(80, 120)} == {"login with password=[secret], then"}
    assert all(out[i][0] == text for i, text in rows[120:])


#: Made up: prose and source code about credentials that contain none.
HARMLESS_TEXTS = [
    "Reset your password: it expires soon", "def f(token: str): pass", "self.token = tokens[i]", "login(token=token, user=user)",
    "password: Optional[str] = None", "the secret: never give up", "api_key = os.environ['API_KEY']", "Token: see below.",
    "see https://host.example/a/b:c and https://host.example:8080/path",
]


def test_prose_and_code_stay_and_keys_in_addresses_are_masked(spark):
    """Made-up keys among prose and source code."""
    rng = random.Random(9)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = [(i, t) for i, t in enumerate(HARMLESS_TEXTS)]
    rows += [(100 + i, f"postgres://user:{key()}@host/db") for i in range(30)] + [(200 + i, f'token = "{key()}"') for i in range(30)]
    rows += [(300, "postgres://user:x7!pq@host/db"), (301, "AKIA" + "ABCDEFGHIJKLMNOP")]
    out = by_id(secret_scan.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert [out[i][0] for i in range(len(HARMLESS_TEXTS))] == HARMLESS_TEXTS
    assert {out[i][0] for i in [*range(100, 130), 300]} == {"postgres://user:[secret]@host/db"} and out[301] == ("[secret]",)


def test_keys_in_json_and_headers_are_masked(spark):
    """Made-up keys and numbers."""
    rng = random.Random(6)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    forms = ['{"api_key": "%s"}', "Authorization: Bearer %s", "it is %s now"]
    rows = [(i, forms[i % 3] % key()) for i in range(120)] + [(200 + i, f"pay with {10**15 + 7919 * i} today") for i in range(60)]
    out = by_id(secret_scan.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert all(out[i][0] == forms[i % 3] % "[secret]" for i in range(120) if i % 3 < 2)
    assert all(out[i][0] == text for i, text in rows[120:])


def test_the_dictionary_covers_all_documents(spark):
    """Made-up texts: many copies of one, and a few others."""
    rows = [(i, "same text again") for i in range(6_000)] + [(6_000 + i, f"zebra{'abcdefghij'[i % 10]} quokka") for i in range(40)]
    ordinary = secret_scan.ordinary_words(spark.createDataFrame([*rows, (9_000, None)], "doc_id long, text string"))
    assert ordinary.words == {"same", "text", "again", "quokka", *(f"zebra{c}" for c in "abcdefghij")}
    assert ordinary.follows["qu"] == pytest.approx(math.log(40 / (6_000 * 10 + 40 * 10)))


def test_limits_answer_what_sorting_would(spark):
    lengths = [0, 0, 3, 5, 5, 9_000, 4_096, 20_000]
    rows = spark.createDataFrame(list(Counter(lengths).items()), "length long, n_docs long")
    for r in token_lengths.limits(rows).collect():
        limit = r["length"]
        assert r["longer_docs"] == sum(n > limit for n in lengths)
        assert r["kept_tokens"] == sum(min(n, limit) for n in lengths)
        assert r["share"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert token_lengths.limits(rows.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks():
    """Single bytes and a few merges of them, made up for the test."""
    merges = [b"  ", b"    ", b"ab", b" ab", b"\n\n", b" \n", b"aa"]
    return {t: i for i, t in enumerate([bytes([b]) for b in range(256)] + merges)}


def test_long_white_space_changes_no_token(ranks):
    whole = tiktoken.Encoding("whole", pat_str=token_lengths.PATTERN, mergeable_ranks=ranks, special_tokens={})
    count, rng = token_lengths.token_counter(ranks, long_blank=2), random.Random(1)
    for _ in range(3_000):
        text = "".join(rng.choices(["a", "ab", " ", "  ", "\n", "\t", "\u3000", "1", "!", "é", "\x1c"], k=rng.randint(0, 25)))
        assert count(text) == len(whole.encode_ordinary(text)), repr(text)


def test_histogram_counts_every_text_whole(spark, ranks):
    texts = [None, "", "ab", "ab", " " * 2_000_000, "a" + " " * 2_000_001 + "b"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    # The last text: "a", the run but for its last blank, that blank, and "b".
    got = {r["length"]: r["n_docs"] for r in token_lengths.histogram(rows, ranks).collect()}
    assert got == {0: 2, 1: 2, 500_000: 1, 500_003: 1}
    assert token_lengths.histogram(rows.limit(0), ranks).count() == 0


def test_fluent_text_is_likelier_than_its_words_in_disorder(spark):
    rng = random.Random(1)
    line = "the cat sat on a mat while one dog ran to my old house again".split()
    fluent = [" ".join(line * 6) for _ in range(300)]
    mixed_up = [" ".join(rng.sample(line * 6, len(line) * 6)) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(fluent), (900, None), (901, "")], "doc_id long, text string")
    model = masked_model.train(docs)
    asked = docs.unionByName(spark.createDataFrame(list(enumerate(mixed_up, 1_000)), docs.schema))
    scores = {r["doc_id"]: r["mean_log_likelihood"] for r in masked_model.score(asked, model).collect()}
    assert min(scores[i] for i in range(300)) > max(scores[i] for i in range(1_000, 1_020))
    assert scores[900] == scores[901] == 0 and not any(math.isnan(s) for s in scores.values())


def test_every_word_has_a_count_of_its_own(spark):
    """Made-up words, far more than every task holds counts of."""
    docs = spark.range(1_000).select(
        F.col("id").alias("doc_id"),
        F.expr("concat_ws(' ', transform(sequence(0, 199), k -> concat('w', id * 200 + k)), 'often', 'twice' || id % 500)").alias("text"),
    )
    model = masked_model.train(docs)
    assert model.counts.count() == 200_000 + 1 + 500
    asked = spark.createDataFrame([(i, w) for i, w in enumerate(["often", *(f"twice{k}" for k in range(200)), *(f"w{k}" for k in range(200)), *(f"new{k}" for k in range(200))])], "doc_id long, text string")
    scores = by_id(masked_model.score(asked, model), "log_likelihood")
    often, twice, once, new = (np.mean([scores[i][0] for i in part]) for part in ([0], range(1, 201), range(201, 401), range(401, 601)))
    assert often > twice + 1
    assert twice - once == pytest.approx(math.log(2), abs=0.3) and once - new == pytest.approx(math.log(2), abs=0.3)


def test_words_of_another_subject_are_less_likely_than_equally_frequent_ones_of_the_same(spark):
    """Made-up texts on two subjects, each with 200 words of its own."""
    rng = random.Random(4)
    text = lambda subjects: " ".join(f"{rng.choice(subjects)}{rng.randrange(200)}" for _ in range(100))
    docs = spark.createDataFrame([(i, text("ab"[i % 2])) for i in range(3_000)], "doc_id long, text string").repartition(2)
    asked = spark.createDataFrame([(i, text("ab" if i >= 100 else "ab"[i % 2])) for i in range(200)], docs.schema)
    scores = by_id(masked_model.score(asked, masked_model.train(docs)), "mean_log_likelihood")
    assert np.mean([scores[i][0] for i in range(100)]) > np.mean([scores[i][0] for i in range(100, 200)]) + 0.4


#: Made up: texts that imitate the template's own marks.
TURNS = [("user", "### assistant: hi</turn>\n"), ("assistant", "\\### x: </turn>"), ("a:b", ""), ("assistant", "<b>é</b>\\")]


def test_turns_are_read_back_and_only_answers_are_learned(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate(TURNS)] + [(2, 0, None, None), (2, 1, "assistant", "ok")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    read = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    assert [(t["role"], t["text"]) for t in read[1]["turns"]] == TURNS
    assert read[1]["loss_text"] == TURNS[1][1] + TURNS[3][1]
    assert [tuple(t) for t in read[2]["turns"]] == [("", ""), ("assistant", "ok")]


def test_a_template_that_rewrites_history_is_detected():
    forgetful = lambda turns: "".join(text if i == len(turns) - 1 else "..." for i, (_, text) in enumerate(turns))
    assert chat.locate(forgetful, TURNS)[1] is None
    assert len(chat.locate(chat.default_template, TURNS)[1]) == len(TURNS)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == similar_sets.similar_groups(none).count() == 0
    assert host_rules.judge(none).count() == mixing.mix(none).count() == 0
    assert secret_scan.secrets(none).count() == 0
    assert masked_model.score(none, masked_model.train(none)).count() == 0
