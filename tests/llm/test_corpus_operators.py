"""Corpus operators on small made-up texts, against plain versions of what they compute."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from askroute.llm import decontamination, languages, mixing, near_duplicates, near_vectors, quality, repeated_passages, sharding, toxicity
from askroute.llm import text as tx
from askroute.llm.fm_index import FMIndex

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, component string"


def _texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(vocabulary, 90)) for _ in range(12)]
    shared = " ".join(rng.choice(vocabulary, 50))
    near = [base[0].replace(base[0].split()[k], "edit", 1) for k in (3, 40)]
    long = " ".join(rng.choice(vocabulary, 30_000))
    return [*base, base[1], base[1], *near, f"x {shared} y", f"{shared}\n{base[2]}", long, None, "", " \t\n", "one", "One", "é\u0085è ç", "a b c d"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", None, 1, "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, 1, "x", "y")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(12)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct().collect()
    sets = {}
    for r in rows:
        words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in r["text"] or ""))
        sets[r["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = min(component[a], component[b])
    got = near_duplicates.near_duplicate_groups(docs).where("doc_id is not null").distinct().collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def _components(sets: list[set], percent: int) -> set[frozenset[int]]:
    """Groups of sets that hang together by similar pairs, from all pairs."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if 100 * shared >= percent * (len(a) + len(sets[j]) - shared):
                root[find(i)] = find(j)
    groups = {}
    for i in range(len(sets)):
        groups.setdefault(find(i), set()).add(i)
    return {frozenset(g) for g in groups.values()}


def _edited_copies(base: list[str], copies: int, edits: int, shared: int, rng: np.random.Generator) -> list[list[str]]:
    """Made-up copies of one text with single edits each; the first ``shared`` pairs of copies have one edit in common."""
    out = []
    for k in range(copies):
        text = list(base)
        for e, place in enumerate(rng.choice(len(base), edits, replace=False)):
            text[place] = chr(0x4E00 + (k * edits + e) % 20000)
        out.append(text)
    for k in range(shared):
        place = rng.integers(len(base))
        out[2 * k][place] = out[2 * k + 1][place] = chr(0x3400 + k)
    return out


def test_a_family_of_edited_copies_keeps_its_links(spark):
    rng = np.random.default_rng(17)
    texts = _edited_copies([f"w{i}" for i in range(400)], 300, 4, 100, rng)
    want = _components([{tuple(t[i : i + 5]) for i in range(396)} for t in texts], 85)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    groups = {}
    for r in near_duplicates.near_duplicate_groups(docs).collect():
        groups.setdefault(r["component_id"], set()).add(r["doc_id"])
    assert {frozenset(g) for g in groups.values()} == want and len(want) < 200


def test_training_documents_share_less_than_80_percent(spark):
    words = [f"w{i}" for i in range(100)]
    edited = ["edit" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 1


def test_one_row_stays_of_repeated_rows_and_other_texts_of_an_id_stay(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(40)) for k in "abc")
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (4, "only once")]
    got = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in got) == sorted([a, b, c, "only once"])


def test_repeated_passages_equal_counted_windows(docs):
    rows = docs.select("doc_id", "text").collect()
    words = [WORDS.findall(r["text"] or "") for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = Counter()
    for r, w in zip(rows, words):
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        want[(r["doc_id"], len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))] += 1
    assert Counter(tuple(r) for r in repeated_passages.without_repeated_passages(docs).collect()) == want


def test_fm_index_finds_the_longest_repeated_ends():
    text = np.array([5, 1, 2, 3, 9, 1, 2, 3, 7, 7, 2, 3])
    index = FMIndex(text, np.array([0, 8, 8, 12]))
    assert index.matching_lengths(np.array([[1, 2, 3], [9, 2, 3], [3, 7, 7], [4, 4, 4]])).tolist() == [3, 2, 1, 0]


def test_vector_groups_equal_all_pairs_and_odd_vectors_stay_alone(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((60, 20))
    x[30:45] = x[:15] + 0.1 * rng.standard_normal((15, 20))
    x[50] = x[0]
    odd = [(60, None), (61, []), (62, [0.0] * 20), (63, [float("nan")] * 20), (64, [None] * 20), (65, [1.0, 2.0]), (None, x[0].tolist())]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    component = np.arange(60)
    for _ in range(10):
        component = np.array([component[near[i]].min() for i in range(60)])
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_vector_groups(rows, tile=16).collect()}
    assert {i: got[i] for i in range(60)} == {i: (int(near[i].sum()) - 1, int(component[i])) for i in range(60)}
    assert all(got[i] == (0, i) for i in range(60, 66)) and got[None] == (0, None)


def test_shards_hold_every_row_once_and_grow_into_the_new_one_alone(docs):
    got = sharding.shuffled_shards(docs, shards=4, bucket_bytes=20_000).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    for shard in {r["shard"] for r in got}:
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 4) for r in got)


def test_columns_of_any_name_pass_all_stages_unchanged(spark, labels, tmp_path):
    names = "repeats cut tied_share tied_rows position copies row order bucket _bucket _order best before place _toxicity_ busy".split()
    rows = [(i, t, "s", *[f"{n} {i}" for n in names]) for i, t in enumerate(_texts()[:12])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "not to be found in any text of these")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[1:]:
        got = stage(spark, docs, str(tmp_path))
        assert {tuple(r)[: len(docs.columns)] for r in got.collect()} <= set(rows) and got.columns[: len(docs.columns)] == docs.columns, name
        assert got.count() >= 10, name


def test_mix_meets_its_targets(spark):
    rows = [(i, "word " * (1 + i % 7), ("a", "b", None)[i % 3]) for i in range(3000)] + [(5000, None, "empty")]
    got = mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target = Counter(), {}
    for r in got:
        source = rows[r["doc_id"]][2] if r["doc_id"] < 3000 else "empty"
        assert r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    total = sum(r["size"] for r in got)
    # Weights 1, 2, 3, 1 for a, b, empty and null; the empty source's share goes to the others.
    assert target == pytest.approx({"a": total / 4, "b": total / 2, "empty": 0, None: total / 4})
    assert all(abs(taken[s] - target[s]) <= 7 for s in target)
    assert len(got) == len(rows)


def test_questions_with_other_numbers_and_names_are_found(spark):
    item = "If a train from Boston travels 60 km in 2 hours then how far does it go in 5 hours of steady driving"
    changed = item.replace("Boston", "Madrid").replace("60", "75")
    mixed_up = item.replace("2 hours", "3 hours", 1).replace("60", "3").replace("5", "3")
    texts = [item, "Some words before. " + changed + " and after", "nothing of the kind is said in this text at all", None, "", mixed_up]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {r["doc_id"]: (r["item_id"], r["same_values"]) for r in decontamination.benchmark_matches(docs, items).collect()}
    assert got[0] == (7, True) and got[1] == (7, False) and not {2, 3, 4} & set(got)


def test_a_batch_of_texts_is_hashed_in_little_memory():
    batch = pa.record_batch({"text": pa.array(["some words of a text " * 500] * 200)})
    tracemalloc.start()
    for part in tx.chunks(batch):
        decontamination.templates(part.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6


def test_items_are_only_cut_into_windows_of_their_own_length(spark):
    items = [(1, "which river is long"), (2, "please name the capital city now"), (3, "what is the name of the tallest tree here")]
    docs = [(0, "please name the capital of any land"), (1, "so what is the name of that"), (2, "well please name the capital city now then")]
    got = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(2, 2)}


def test_verbatim_items_are_found_whatever_they_are_made_of(spark):
    texts = ["Compute 12 * 34 + 56", "2 3 5 7 11 13 17 19 23 29 31", "Anna Bert Carla Dora Emil Frida Gustav Hanna Ida Jonas", "Boston lies in Massachusetts", "Define entropy"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = [(i, f"we were asked {t} and said so") for i, t in enumerate(texts)] + [(9, "we were asked 13 * 35 + 57 and 1 4 6 8 10 12 14 16")]
    got = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in got} == {(i, i, True) for i in range(5)}


def test_classifiers_score_every_row_of_odd_tables(docs, labels):
    for scores in (toxicity.toxicity_scores(docs, labels), quality.quality_scores(docs, labels)):
        got = scores.collect()
        assert len(got) == docs.count() and all(0 <= r["score"] <= 1 for r in got)
    got = languages.language_predictions(docs).collect()
    assert {r["lang_pred"] for r in got if r["doc_id"] in (19, 20, 21)} == {"und"}


def test_stages_pass_empty_tables_and_keep_columns(spark, docs, labels, tmp_path):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "a b c d e f g h i")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs.limit(0), str(tmp_path))
        assert got.count() == 0, name
        assert name == "sharding" or got.columns == docs.columns
