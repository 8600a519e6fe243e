"""The jobs over whole tables: checksums, sizes and how well the classifiers judge texts they never saw."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from askroute.llm import languages, mixing, quality, sharding, toxicity
from tests.conftest import data_dir


def table(name, scale):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def area_under_curve(scores, labels):
    """The chance that a row of label 1 scores above one of label 0, ties counted half."""
    ones, zeros = (np.array([s for s, y in zip(scores, labels) if y == k]) for k in (1, 0))
    return ((ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2).item()


def test_shards_carry_size_and_checksum_of_every_text(spark):
    given = sorted((r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in table("documents", "sf0.01"))
    rows = sharding.document_shards(spark, data_dir("sf0.01")).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == given
    slots = {}
    for r in rows:
        assert 0 <= r["shard"] <= 15
        slots.setdefault(r["shard"], []).append(r["slot"])
    for found in slots.values():
        assert np.ptp(np.diff(sorted(found))) == 0 and len(set(found)) == len(found)


def test_mix_counts_the_words_of_every_text(spark):
    words = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in table("documents", "sf0.01")}
    rows = mixing.document_mix(spark, data_dir("sf0.01")).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == words
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)


def test_languages_of_unseen_texts(spark):
    given = {r["doc_id"]: r["lang"] for r in table("documents", "sf0.01")}
    rows = [r for r in languages.document_languages(spark, data_dir("sf0.01")).collect() if r["held_out"] and given[r["doc_id"]]]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    judged = [r["lang_pred"] == given[r["doc_id"]] for r in rows if r["lang_pred"] != "und"]
    assert len(judged) > 100 and np.mean(judged) > 0.97


def test_a_very_long_text_gets_its_language(spark):
    # Made-up sentences; one text is longer than the pieces that texts are handled in.
    english, german = "the house and the garden are near the river ", "das haus und der garten liegen nicht weit vom fluss "
    rows = [(i, (english, german)[i % 2] * (1 + i % 5), ("en", "de")[i % 2]) for i in range(40)] + [(100, german * 40_000, None), (101, english * 40_000, None)]
    found = languages.language_predictions(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect() if r["doc_id"] >= 100} == {100: "de", 101: "en"}


@pytest.mark.parametrize("job, label, least", [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.85)])
def test_classifiers_order_unseen_texts(spark, job, label, least):
    truth = {r["doc_id"]: r[label] for r in table("labels", "sf0.1") if r[label] is not None}
    rows = [r for r in job(spark, data_dir("sf0.1")).collect() if r["held_out"] and r["doc_id"] in truth]
    assert area_under_curve([r["score"] for r in rows], [truth[r["doc_id"]] for r in rows]) > least
