"""Token counts, fill-in-middle and spelling variants against plain versions on made-up texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from askroute.llm import fill_in_middle, spelling_variants, token_counts
from tests.conftest import data_dir

ODD_TEXTS = [
    "", None, " ", "  ", "\n\n a", "a  b   c\t\td \n\n e", "it's we'll DON'T 'twas 've,ok", "x<|endoftext|>y", "x  <|endoftext|>  y <|endoftext|>", "a  b  c  　d   e",
    "word,word. (word) \"word\"; ...!? 12,5 3.14 e=mc^2", "naïve façade — “quoted” …", "日本語のテキスト です。", "😀😀 a😀b", "x\u0085y \u0085 z", "tab\t\tend\t", "a" * 300 + " " * 50 + "b", "<P>kept", "a<M>", "<S", "P>", "é", "\r\n\r\nline\r\n",
]


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(4)
    alphabet = list("ab c,.'\n\t é —<|>1S2PM")
    texts = ODD_TEXTS + ["".join(rng.choice(alphabet, rng.integers(1, 120))) for _ in range(300)]
    texts.append(" ".join(rng.choice(["long", "texts,", "are\n", "counted  ", "whole"], 300_000)))  # over 1 MB
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "b", 2)], "doc_id long, text string, row string, key int").repartition(4)


def test_token_counts_equal_encoding_whole_texts(docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = Tokenizer.from_file(path)
    want = Counter()
    for r in docs.collect():
        n = len(encoder.encode(r["text"] or "", add_special_tokens=False))
        want[r["doc_id"], len((r["text"] or "").encode()), n, n > 512] += 1
    assert Counter(tuple(r) for r in token_counts.token_counts(docs, path).collect()) == want
    # The same when hardly any pre-token counts as frequent and the others are joined.
    monkeypatch.setattr(token_counts, "FREQUENT_SHARE", 5)
    assert Counter(tuple(r) for r in token_counts.token_counts(docs, path).collect()) == want
    assert token_counts.token_counts(docs.limit(0), path).count() == 0


def _plain_fill_in_middle(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return doc_id, n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_plain_cuts_and_come_back(docs):
    got = fill_in_middle.restored_texts(fill_in_middle.fill_in_middle(docs)).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter(_plain_fill_in_middle(r["doc_id"], r["text"]) for r in docs.collect())
    assert Counter((r["doc_id"], r["restored"]) for r in got) == Counter((r["doc_id"], r["text"] or "") for r in docs.collect())
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_hashes_of_the_registered_table_are_those_of_its_texts(spark):
    got = {r["doc_id"]: r for r in fill_in_middle.document_fill_in_middle(spark, data_dir("sf0.001")).collect()}
    for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect():
        row = got[r["doc_id"]]
        assert row["restored_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
        assert row["output_sha256"] == hashlib.sha256(_plain_fill_in_middle(r["doc_id"], r["text"])[5].encode()).hexdigest()


def _plain_near_words(counts):
    """Words that share a text with one letter left out, or one replaced, are one edit apart."""
    gaps = {}
    for w in counts:
        for i in range(len(w)):
            gaps.setdefault((i, w[:i] + w[i + 1 :]), set()).add(w)
            gaps.setdefault(w[:i] + w[i + 1 :], set()).add(w)
    near = {w: set() for w in counts}
    for gap, words in gaps.items():
        for w in words:
            near[w] |= words - {w} if isinstance(gap, tuple) else {gap} & counts.keys()
    for w, others in list(near.items()):
        for o in others:
            near[o].add(w)
    return near


def _plain_variants(counts):
    near, form = _plain_near_words(counts), {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_spelling_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    words = {"".join(rng.choice(list("abcé"), rng.integers(5, 9))) for _ in range(1500)} | {"aaaaa", "aaaaaa", "aaaaaaa", "x" * 400, "x" * 401, "ababababab", "babababab"}
    counts = {w: int(n) for w, n in zip(sorted(words), rng.zipf(1.5, len(words)).clip(1, 10**6))}
    got = spelling_variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == _plain_variants(counts) and len(got) == len(counts)


def test_spelling_variants_of_documents(spark):
    counts = Counter()
    for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", r["text"] or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{r['doc_id']}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    got = spelling_variants.document_spelling_variants(spark, data_dir("sf0.001")).collect()
    assert {tuple(r) for r in got} == _plain_variants(counts) and len(got) == len(counts)


def test_no_words_give_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "one word only")], "doc_id long, text string")
    words = spelling_variants.vocabulary(spelling_variants.words_with_misspellings(docs))
    assert spelling_variants.spelling_variants(words).count() == 0
