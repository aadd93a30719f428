"""Operators on documents, each against a plain version on small rows made up for the test."""

import hashlib
import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import boilerplate, decontaminate, hmm, language, mixing, near_duplicates, passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, target string, id long, _id long, _size long, item_id long"


def words(seed, n, letters="abcdefgh"):
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randint(2, 5))) for _ in range(n)]


def table(spark, texts, sources=None):
    """Rows (doc_id from 0) with columns whose names an operator might use itself."""
    rows = [
        (i, text, None, sources[i] if sources else f"s{i % 3}", len(text or ""), "mine", 7, 8, 9, 10)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """Copies, near copies, shared passages, ties, nulls, no words, and one very long text."""
    base, passage = words(1, 120), words(2, 30)
    near = base[:50] + ["changed"] + base[51:]
    texts = [
        " ".join(base),
        " ".join(base),
        " ".join(near).upper(),
        " ".join(words(3, 60) + passage + words(4, 60)),
        " ".join(passage + words(5, 40) + passage),
        None,
        "",
        " \t\n ",
        "one two",
        "One  two",
        "a\x0bb\x0cc d é " * 12,
        " ".join(words(6, 30_000)),
    ]
    return texts


def split(text):
    return (text or "").encode().split()


def grouped_by_all_pairs(texts, size):
    """(set size, smallest id reachable) of each text, from a comparison of all pairs."""
    sets = []
    for text in texts:
        own = [w.lower() for w in split(text)]
        n = min(size, len(own)) or 1
        sets.append({tuple(own[i : i + n]) for i in range(len(own) - n + 1)})
    component = list(range(len(sets)))
    pairs = itertools.combinations(range(len(sets)), 2)
    links = [(a, b) for a, b in pairs if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_near_duplicates_match_all_pairs(spark, corpus):
    rows = near_duplicates.near_duplicates(table(spark, corpus), size=4).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert found == grouped_by_all_pairs(corpus, 4)
    assert found[2][1] == 0


def test_copies_around_the_threshold_match_all_pairs(spark):
    """Many copies of one text, each changed in places of its own or in common ones."""
    pick, base, texts = random.Random(5), words(1, 150), []
    for i in range(90):
        text = list(base)
        for at in pick.sample(range(150), pick.randint(1, 7)):
            text[at] = f"new{at if i % 3 else i}"
        texts.append(" ".join(text))
    rows = near_duplicates.near_duplicates(table(spark, texts), size=4).collect()
    expected = grouped_by_all_pairs(texts, 4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert 2 < len({component for _, component in expected.values()}) < 80


def test_a_chain_of_near_duplicates_is_one_group(spark):
    """Neighbours are alike, the ends are not; no single hub links them all."""
    base = words(1, 200)
    texts = [" ".join([f"new{j}" for j in range(i * 6)] + base[i * 6 :]) for i in range(12)]
    rows = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r.component_id for r in rows} == {0}


def test_repeated_passages_match_a_scan_in_order(spark, corpus):
    found = {r.doc_id: r for r in passages.remove_repeated_passages(table(spark, corpus), 20, 5).collect()}
    seen, removed = set(), 0
    for i, text in enumerate(corpus):
        own = split(text)
        cut = [False] * len(own)
        for at in range(len(own) - 19):
            window = tuple(own[at : at + 20])
            if window in seen:
                cut[at : at + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, gone in zip(own, cut, strict=True) if not gone)
        assert (found[i].n_words, found[i].n_removed, bytes(found[i].text)) == (len(own), sum(cut), kept)
        removed += sum(cut)
    assert removed > 150


def test_passage_lengths_that_doubling_misses_are_refused(spark, corpus):
    with pytest.raises(ValueError):
        passages.remove_repeated_passages(table(spark, corpus), 50)


def test_lines_of_many_sites_stay_in_one_document(spark):
    notice = "This notice stands on every page of the web."
    texts = [f"{notice}\nown line number {i} of this page\n{notice} " for i in range(12)]
    texts += ["short\n" * 3, None, "", notice]
    docs = table(spark, texts, [f"s{i}" for i in range(15)] + [None])
    rows = {r.doc_id: r for r in boilerplate.remove_shared_lines(docs, min_sites=13).collect()}
    assert rows[0].text == texts[0]
    assert [rows[i].text for i in range(1, 12)] == [f"own line number {i} of this page" for i in range(1, 12)]
    assert [rows[i].text for i in (12, 13, 14, 15)] == ["short\n" * 3, None, "", ""]
    assert rows[3].target == "mine" and rows[3].id == 7 and rows[3]._lines.removed == 2
    # Thirteen sites have the line; with fourteen asked for, nothing changes.
    assert (rows[3]._id, rows[3]._size, rows[3].item_id) == (8, 9, 10)
    same = boilerplate.remove_shared_lines(docs, min_sites=14).collect()
    assert {r.doc_id: r.text for r in same} == dict(enumerate(texts))


def test_short_lines_of_many_sites_are_removed(spark):
    """Twelve characters need twice as many sites as twenty-four, four characters six times as many."""
    texts = [f"Contact us!!\nThe.\n\nown line number {i} of this page" for i in range(8)]
    docs = table(spark, texts, [f"s{i}" for i in range(8)])
    rows = {r.doc_id: r.text for r in boilerplate.remove_shared_lines(docs, min_sites=4).collect()}
    assert rows == {0: texts[0]} | {i: f"The.\n\nown line number {i} of this page" for i in range(1, 8)}
    same = boilerplate.remove_shared_lines(docs.where("doc_id > 0"), min_sites=4).collect()
    assert {r.text for r in same} == set(texts[1:])


def items_found(docs, benchmark):
    """(item_id, start_word, n_words) of the items in each document."""
    found = {r.doc_id: [] for r in docs.select("doc_id").collect()}
    for r in decontaminate.benchmark_matches(docs, benchmark).collect():
        found[r.doc_id].append((r.item_id, r.start_word, r.n_words))
    return found


def test_benchmark_items_are_found_whole_or_nearly(spark):
    item, other = words(1, 30), words(2, 18)
    changed = item[:29] + ["else"]
    texts = [
        " ".join(words(3, 50) + item + words(4, 50)),
        " ".join(words(5, 10) + changed).upper(),
        " ".join(words(6, 300)),
        " ".join(item[:12] + words(7, 40)),
        None,
        "",
        " ".join(other * 2),
    ]
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (2, " ".join(other)), (3, None), (None, "x"), (4, "too short")],
        "item_id long, text string",
    )
    docs = table(spark, texts)
    found = items_found(docs, benchmark)
    # One word further up as many shingles are shared: the first such window counts.
    assert found == {0: [(1, 50, 30)], 1: [(1, 9, 30)], 2: [], 3: [], 4: [], 5: [], 6: [(2, 0, 18)]}
    empty = benchmark.limit(0)
    assert decontaminate.benchmark_matches(docs, empty).isEmpty()


def test_texts_shorter_than_the_benchmark_item_are_found(spark):
    item = words(1, 37)
    texts = [" ".join(item[:-1]), " ".join(item[2:]), " ".join(item[:20]), " ".join(words(2, 36))]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    docs = table(spark, texts)
    found = items_found(docs, benchmark)
    assert found == {0: [(1, 0, 36)], 1: [(1, 0, 35)], 2: [], 3: []}


def test_a_match_does_not_depend_on_the_part_of_the_item(spark, monkeypatch):
    """All items open alike; each copy has two of its own words changed, which is too much."""
    opening = words(1, 24)
    own = [words(10 + i, 10) for i in range(9)]
    items = [(i, " ".join(opening + x)) for i, x in enumerate(own)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    copies = [" ".join(opening + x[:8] + ["new", "newer"]) for x in own]
    docs = table(spark, [*copies, items[4][1]])
    expected = {i: [] for i in range(9)} | {9: [(4, 0, 34)]}
    assert items_found(docs, benchmark) == expected
    monkeypatch.setattr(decontaminate, "INDEXED", 4)
    assert items_found(docs, benchmark) == expected


def test_language_of_held_out_texts(spark):
    kinds = {"xx": "abcde", "yy": "defgh"}
    texts = [" ".join(words(i, 12, kinds["xx" if i % 2 else "yy"])) for i in range(60)]
    rows = [(text, "xx" if i % 2 else "yy") for i, text in enumerate(texts)]
    model = language.train_language_model(
        spark.createDataFrame([*rows[:40], (None, "xx"), ("abc", None)], "text string, lang string")
    )
    docs = table(spark, [*texts[40:], None, "", "12 ?!", texts[41] * 3000])
    found = docs.select("doc_id", language.identify_language(docs, model).alias("x")).collect()
    got = {r.doc_id: r.x.lang for r in found}
    assert [got[i] for i in range(20)] == [lang for _, lang in rows[40:]]
    assert [got[i] for i in range(20, 24)] == ["und", "und", "und", "xx"]
    assert all(0 <= r.x.score <= 1 for r in found)
    nothing = language.train_language_model(docs.where("lang is not null"))
    assert docs.select(language.identify_language(docs, nothing).alias("x")).where("x.lang <> 'und'").isEmpty()


def test_mixture_follows_the_weights_and_limits(spark):
    sizes = spark.createDataFrame(
        [("a", 10), ("b", 1000), ("c", 500), (None, 100), ("z", 0)], "source string, source_size long"
    )
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    left, weights, limits = 1.5 * 1610, {"a": 5, "b": 2, "c": 1, "z": 5, None: 2}, {}
    while True:  # share what is left by weight, hold those above their limit, and start again
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = {s: 2.0 * n for s, n in [("a", 10), ("b", 1000), ("c", 500), (None, 100), ("z", 0)]}
        above = [s for s in share if share[s] > full[s]]
        if not above:
            break
        for s in above:
            limits[s] = full[s]
            left -= full[s]
            del weights[s]
    assert targets == pytest.approx(limits | share)


def test_mixed_documents_are_repeated_by_rate(spark):
    texts = [" ".join(words(i, 20)) for i in range(400)] + [None, ""]
    docs = table(spark, texts, ["a" if i % 4 else "b" for i in range(401)] + [None])
    rows = mixing.assign_copies(docs).collect()
    assert rows == mixing.assign_copies(docs).collect()
    for source in ("a", "b"):
        own = [r for r in rows if r.source == source]
        taken = sum(r._mix["size"] * r._mix.copies for r in own)
        assert taken == pytest.approx(own[0]._mix.target, rel=0.15)
    out = mixing.mix_sources(docs)
    assert out.columns == docs.columns
    assert Counter(r.doc_id for r in out.collect()) == {r.doc_id: r._mix.copies for r in rows if r._mix.copies}


def test_a_training_step_sums_over_all_state_paths():
    """Expected counts of a first segment and a later, shorter one."""
    random = hmm.np.random.default_rng(2)
    model = hmm.HiddenMarkovModel.from_counts(*(random.random(s) for s in ((3,), (3,), (3, 3), (hmm.SYMBOLS, 3))))
    segments, first = hmm.np.array([[5, 9, 5, 7], [9, hmm.END, -1, -1]]), hmm.np.array([True, False])
    expected = [hmm.np.zeros(x.shape) for x in (model.start, model.inner, model.moves, model.emits)]
    for row, begin, entry in zip(segments, (model.start, model.inner), (0, 1), strict=True):
        own = [symbol for symbol in row if symbol >= 0]
        paths = {}
        for path in itertools.product(range(3), repeat=len(own)):
            p = begin[path[0]] * math.prod(model.emits[symbol, state] for symbol, state in zip(own, path, strict=True))
            paths[path] = p * math.prod(model.moves[a, b] for a, b in itertools.pairwise(path))
        for path, p in paths.items():
            p /= sum(paths.values())
            expected[entry][path[0]] += p
            for a, b in itertools.pairwise(path):
                expected[2][a, b] += p
            for symbol, state in zip(own, path, strict=True):
                expected[3][symbol, state] += p
    for found, own in zip(hmm._expected(model, segments, first), expected, strict=True):
        assert hmm.np.allclose(found, own)


def test_forward_recursion_sums_over_all_state_paths():
    model = hmm.HiddenMarkovModel.from_counts(
        *(hmm.np.random.default_rng(1).random(shape) for shape in ((3,), (3,), (3, 3), (hmm.SYMBOLS, 3)))
    )
    text = hmm.np.array([5, 9, 5, hmm.END], hmm.np.uint16)
    total = 0.0
    for path in itertools.product(range(3), repeat=len(text)):
        p = model.start[path[0]] * model.emits[text[0], path[0]]
        for t in range(1, len(text)):
            p *= model.moves[path[t - 1], path[t]] * model.emits[text[t], path[t]]
        total += p
    assert hmm.log_likelihood(model, [text, text[:2]])[0] == pytest.approx(math.log10(total))


def test_scores_of_held_out_texts(spark, corpus):
    texts = corpus[:11] + [" ".join(words(1, 100, "abc" if i % 2 else "xyz")[i % 40 :]) for i in range(60)]
    docs = table(spark, texts).selectExpr("doc_id", "text", "doc_id % 5 = 0 held_out")
    rows = hmm.score_texts(docs, states=2, parts=2, rounds=4).collect()
    tokens = {i: [w.lower() for w in split(text)] + [None] for i, text in enumerate(texts)}
    counts = Counter(w for i, own in tokens.items() if i % 5 for w in own)
    n = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(base)
    late = [r for r in rows if r.doc_id >= 11 and r.held_out]
    assert sum(r.score for r in late) > sum(r.base_score for r in late)


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["x"]).limit(0)
    model = language.train_language_model(docs)
    results = [
        near_duplicates.near_duplicates(docs),
        passages.remove_repeated_passages(docs),
        boilerplate.remove_shared_lines(docs),
        mixing.mix_sources(docs),
        hmm.score_texts(docs.selectExpr("doc_id", "text", "false held_out"), parts=1, rounds=1),
        docs.select(language.identify_language(docs, model)),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_rows_without_an_id_and_repeated_rows(spark, corpus):
    docs = table(spark, corpus[:6]).selectExpr("if(doc_id = 1, null, doc_id) doc_id", "text", "source")
    docs = docs.union(docs)
    assert near_duplicates.near_duplicates(docs).where("doc_id is null and component_id is null").count() == 2
    kept = passages.remove_repeated_passages(docs).where("doc_id is null").collect()
    assert [r.n_removed for r in kept] == [120, 120]
    assert boilerplate.remove_shared_lines(docs).count() == mixing.assign_copies(docs).count() == 12


def test_kept_text_digest_is_that_of_its_bytes(spark):
    row = passages.remove_repeated_passages(table(spark, ["é  ü\nx"])).selectExpr("sha2(text, 256) d").first()
    assert row.d == hashlib.sha256("é ü x".encode()).hexdigest()
