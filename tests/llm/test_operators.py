"""Every corpus operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salescope.llm import pii, words
from salescope.llm.bpe import decode_documents, encode_documents, load_encoding, rank_file, safe_chunks
from salescope.llm.components import connected_components
from salescope.llm.idcoder import decode_blocks, encode_blocks
from salescope.llm.licenses import LicenseRule, default_rules, scan_licenses, scan_text
from salescope.llm.mixing import draw_mixture, plan_mixture
from salescope.llm.near import estimate_similarity, near_duplicates, sketch
from salescope.llm.quality import fit_forest, quality_verdicts, ratios, text_counts
from salescope.llm.tables import labelled_documents
from salescope.llm.repeats import COVERS, drop_repeated_passages
from salescope.llm.spots import fingerprint_with_edits, pruned_jaccard
from salescope.llm.tokenfiles import pack_ids, read_token_files, unpack_ids, write_token_files
from salescope.llm.toxicity import learn_toxicity, score_toxicity
from salescope.llm.wordids import tokenizer_file
from tests.llm.conftest import SCHEMA, prose, table

SPACED = r"[^\x20\x09-\x0D]+"


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.mark.parametrize("slice_bytes", [1 << 18, 61])
def test_word_hashes_follow_the_words(monkeypatch, odd_texts, slice_bytes):
    monkeypatch.setattr(words, "_SLICE_BYTES", slice_bytes)
    texts = [t for t in odd_texts if t is None or len(t) < 50_000]
    hashes, bounds = words.hashed_words(pa.array(texts), words.SPACED)
    known = {}
    for text, start, end in zip(texts, bounds, bounds[1:]):
        own = re.findall(SPACED, text or "")
        assert len(own) == end - start
        assert all(known.setdefault(word, h) == h for word, h in zip(own, hashes[start:end].tolist()))
    assert len(set(known.values())) == len(known)


def test_bpe_gives_back_every_text(spark, odd_texts):
    encoding = load_encoding(rank_file())
    rows = by_id(decode_documents(encode_documents(table(spark, odd_texts))))
    for i, text in enumerate(odd_texts, 1):
        assert bytes(rows[i].decoded).decode() == (text or "")
        if len(text or "") < 100_000:
            assert np.frombuffer(bytes(rows[i].ids), "<u4").tolist() == encoding.encode_ordinary(text or "")
    text = prose(4, 500) + "\n\n  it's 12 " + prose(5, 500)
    assert [i for chunk in safe_chunks(text, 100) for i in encoding.encode_ordinary(chunk)] == encoding.encode_ordinary(text)


def test_range_coder_round_trip_and_damage():
    draw = np.random.default_rng(1)
    for ids in (np.zeros((1, 9), int), draw.integers(0, 2**16, (7, 300)), np.full((2, 500), 2**16 - 1), np.tile(draw.integers(0, 50_000, 20), (3, 30))):
        assert (decode_blocks(encode_blocks(ids), ids.shape[1]) == ids).all()
    blocks = pack_ids(draw.integers(0, 50_000, 5000))
    blocks[1]["code"] = bytes(200) + blocks[1]["code"][200:]  # damaged on purpose
    with pytest.raises(ValueError):
        unpack_ids(blocks)


def test_token_files_keep_order_and_ids(spark, odd_texts, tmp_path):
    write_token_files(table(spark, odd_texts), f"{tmp_path}/ids", slice_bytes=50_000)
    assert spark.read.parquet(f"{tmp_path}/ids").count() > 2
    rows, start, encoding = by_id(read_token_files(spark, f"{tmp_path}/ids")), 0, load_encoding(rank_file())
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for i, text in enumerate(odd_texts, 1):
        ids = np.frombuffer(bytes(rows[i].ids), "<u4").tolist()
        assert ids[-1] == 0 and encoding.decode(ids[:-1]) == (text or "") and ids[:-1] == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids))
        start += len(ids)


def test_runs_of_long_texts_make_more_slices(spark, tmp_path):
    docs = table(spark, [prose(i, 4 if i < 40 else 4000) for i in range(60)]).repartition(4)
    write_token_files(docs, f"{tmp_path}/ids", slice_bytes=40_000)
    slices = spark.read.parquet(f"{tmp_path}/ids").orderBy("slice").collect()
    assert [i for one in slices for i in one.doc_ids] == list(range(1, 61)) and max(sum(one.lengths) for one in slices) < 45_000


def test_repeated_passages_match_brute_force(spark, odd_texts):
    shared = prose(9, 45)
    texts = [*odd_texts, f"{prose(10, 30)} {shared} {prose(11, 20)}", f"{shared} {prose(12, 5)} {shared}", prose(13, 34)]
    lists = [re.findall(SPACED, text or "") for text in texts]
    times = Counter(tuple(own[i : i + 35]) for own in lists for i in range(len(own) - 34))
    rows = by_id(drop_repeated_passages(table(spark, texts), slice_bytes=30_000))
    for i, own in enumerate(lists, 1):
        gone = {j for s in range(len(own) - 34) if times[tuple(own[s : s + 35])] > 1 for j in range(s, s + 35)}
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept) == (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))


def test_covers_reach_every_shift():
    assert all({(a - b) % period for a in cover for b in cover} == set(range(period)) for period, cover in COVERS.items())


def test_near_duplicates_match_brute_force(spark, odd_texts):
    base = prose(20, 120).split()
    edits = [" ".join(w if (j * 7 + i) % 120 >= i else f"new{i}x{j}" for j, w in enumerate(base)) for i in range(24)]
    texts = [*odd_texts, *edits, edits[3].upper()]
    sets = []
    for text in texts:
        own = re.findall(SPACED, (text or "").lower() if (text or "").isascii() else text or "")
        sets.append({tuple(own[i : i + 2]) for i in range(len(own) - 1)} or ({tuple(own)} if own else set()))
    smallest = list(range(1, len(texts) + 1))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    rows = by_id(near_duplicates(table(spark, texts), shingle=2))
    assert [(rows[i].n_shingles, rows[i].component_id) for i in range(1, len(texts) + 1)] == [(len(s), c) for s, c in zip(sets, smallest)]


def test_copies_without_an_id_keep_their_links(spark):
    near = [" ".join(w if j != i else "other" for j, w in enumerate(prose(20, 120).split())) for i in (10, 50)]
    lone = [" ".join(w if j != i else "other" for j, w in enumerate(prose(21, 120).split())) for i in (10, 50)]
    docs = table(spark, [near[0], near[0], near[1], lone[0], lone[1]], [None, 7, 3, None, 9])
    assert sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs, shingle=2).collect()) == [(0, 3), (0, 9), (3, 3), (7, 3), (9, 9)]


def test_registers_estimate_similarity():
    pool = words.mix(np.arange(1, 3001, dtype=np.uint64))
    a, b = pool[:2000], pool[500:2500]
    got = estimate_similarity(sketch(a)[None], sketch(b)[None], np.array([2000]), np.array([2000]))[0]
    assert abs(got - 0.6) < 0.15
    assert (np.maximum(sketch(a), sketch(b)) == sketch(pool[:2500])).all()  # registers merge


def test_components_of_a_chain_and_a_star(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(5, 5)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 120)}}


def test_fingerprints_of_edited_texts(spark, odd_texts):
    texts = [text or "" for text in odd_texts]
    rows = by_id(fingerprint_with_edits(table(spark, odd_texts), slice_bytes=50_000))
    for i, text in enumerate(texts, 1):
        after, cut = texts[i % len(texts)], len(text) // 4
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[7].fingerprint == rows[8].fingerprint and rows[7].near_next == 1 and rows[9].near_edited > 0.5
    assert pruned_jaccard(np.arange(10), np.arange(5, 15)) == pytest.approx(1 / 3)


def test_licences_and_suppression(spark, odd_texts):
    assert len(default_rules()) > 200
    notice = "Released under the MIT License. Licensed under the Apache License, Version 2.0. GNU General Public License, version 3"
    row = by_id(scan_licenses(table(spark, [*odd_texts, notice])))[len(odd_texts) + 1]
    assert {d.label for d in row.detections} == {"mit", "apache", "apache-2.0", "gpl", "gpl-3.0"}
    assert sorted(d.start for d in row.detections if d.mention) == [3, 8, 14]
    rules = (LicenseRule("long", "a b c", "b", 1), LicenseRule("short", "b", "b", 1), LicenseRule("high", "c d", "c", 2))
    assert [d.rule.label for d in scan_text("a b c d", rules)[1]] == ["long", "high"]


@pytest.mark.parametrize("notice, label", [
    ("Apache License v2.0", "apache-2.0"), ("Apache License, Version v2.0", "apache-2.0"), ("GNU General Public License v3", "gpl-3.0"), ("Mozilla Public License v2.0", "mpl-2.0"),
    ("CC BY-SA v4.0", "cc-by-sa-4.0"), ("Creative Commons Attribution License v3.0", "cc-by-3.0"), ("FreeBSD License", "bsd-2-clause"), ("CreativeML Open RAIL-M License", "openrail-m"),
])
def test_licence_names_as_written(notice, label):
    assert label in {d.rule.label for d in scan_text(f"It is under the {notice}.", tuple(default_rules()))[1]}


def spellings(parsed) -> list[str]:
    """What a parsed pattern matches: every branch, and what is optional or repeated left out and taken once."""
    found = [""]
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                own = [chr(value)]
            case "IN":
                own = [chr(value[0][1]) if str(value[0][0]) == "LITERAL" else "x"]
            case "NOT_LITERAL":
                own = ["x"]
            case "BRANCH":
                own = [text for branch in value[1] for text in spellings(branch)]
            case "SUBPATTERN":
                own = spellings(value[3])
            case "MAX_REPEAT":
                own = [""] * (value[0] == 0) + spellings(value[2])
        found = [before + text for before in found for text in own]
    return found


def test_every_spelling_holds_its_keyword():
    for rule in default_rules():
        assert all(rule.keyword in text.split() for text in spellings(re._parser.parse(rule.pattern))), rule


def test_exact_personal_data_and_redaction(spark, odd_texts):
    # Addresses and numbers made up for the test.
    text = "Ann a.b@mail.example.org 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111, 4111111111111112 +1 (208) 555-1177 ann (at) example.org"
    row = by_id(pii.find_personal_data(table(spark, [*odd_texts, text]), redact=True))[len(odd_texts) + 1]
    assert [(s.kind, text[s.start : s.end]) for s in row.spans if s.exact] == [("email", "a.b@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (208) 555-1177")]
    assert "ann (at) example.org" in [text[s.start : s.end] for s in row.spans if not s.exact]
    assert "<EMAIL>" in row.redacted and "example" not in row.redacted


def test_candidate_trees_on_held_out_examples():
    model, threshold = pii.fit_judge()
    data, labels = pii._examples(2000, 77)
    chosen = model.predict(data) >= threshold
    assert chosen[labels == 1].mean() > 0.95 and chosen[labels == 0].mean() < 0.03


def test_phone_numbers_without_short_groups():
    # Numbers made up for the test.
    judge = pii.fit_judge()
    found = lambda text: [text[start:end] for _, start, end in pii.find_spans(text, *judge)[1]]
    for number in ("5551234567", "0170 1234567", "030 12345678", "0170/1234567", "01701234567", "00491701234567"):
        assert found(f"Please call me at {number} after six.") == [number]
    assert not any(map(found, ("Your order 5551234567 was sent.", "It is version 20230115 now.", "The total 1700000000 of it.")))


def test_long_secrets_go_whole():
    # Secrets and image data made up for the test.
    judge, draw = pii.fit_judge(), random.Random(3)
    for size in (129, 400, 3000):
        long = "".join(draw.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789") for _ in range(size))
        for before in ("password=", 'token = "', "the session key "):
            assert [(start, end) for _, start, end in pii.find_spans(f"{before}{long} and so on", *judge)[1]] == [(len(before), len(before) + size)]
        assert pii.find_spans(f"data:image/png;base64,{long}== and so on", *judge)[1] == []


def test_quality_counts(spark):
    assert text_counts("a b c\n \na b c\na b c #%")[:5] == (10, 11, 2, 1, 9)
    assert text_counts(None)[:5] == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("junk", [0, 1])
def test_forest_grows_from_clean_rows(junk):
    shouted = text_counts("BUY NOW 100 % $$$ !!! " * 3 + prose(1, 60).upper())
    counts = np.array([text_counts(prose(i, 80 + i % 40)) for i in range(400)] + [shouted] * junk)
    forest, limit = fit_forest(counts, np.arange(len(counts)) < 400)
    assert forest.anomaly(ratios(np.array([shouted])))[0] > limit and (forest.anomaly(ratios(counts[:400])) <= limit).mean() > 0.97


def test_every_labelled_document_sets_the_threshold(spark):
    docs = table(spark, [prose(i, 60 + i % 50) for i in range(12_000)])
    labels = docs.selectExpr("doc_id", "1 AS quality")
    held = quality_verdicts(docs, labels).join(labelled_documents(labels, "quality").where("pmod(draw, 2) = 1"), "doc_id").where("NOT base_failed")
    scores = np.array([row.anomaly for row in held.select("anomaly").collect()])
    limit = np.quantile(scores, 0.995)
    assert held.where("NOT kept").count() == (scores > limit).sum() > 0


def test_mixture_meets_budgets(spark, odd_texts):
    texts = [*odd_texts, *[prose(i, 40) for i in range(60, 160)]]
    docs = table(spark, texts)
    plan = plan_mixture(docs, weights={"source": {"s0": 3.0, "s1": 1.0}}, share=0.6, max_epochs=2)
    leaves = {(r.lang, r.source): r for r in plan.collect()}
    supply = sum(r.tokens for r in leaves.values())
    assert supply == sum(-(-len((t or "").encode()) // 4) for t in texts)
    assert 0.6 * supply - len(leaves) <= sum(r.budget for r in leaves.values()) <= 0.6 * supply + 1
    drawn = Counter()
    for row in draw_mixture(docs, plan).collect():
        drawn[row.lang or "", row.source] += row.copies * -(-len(row.text.encode()) // 4)
    assert drawn and all(n <= leaves[leaf].budget for leaf, n in drawn.items())
    assert all(r.budget <= 2 * r.tokens for r in leaves.values())


def test_mixture_by_real_token_counts(spark):
    docs = table(spark, [prose(i, 40) for i in range(200)]).selectExpr("*", "IF(source = 's0', 300, 100) AS n_tokens")
    plan = plan_mixture(docs, weights={"source": dict.fromkeys(["s0", "s1", "s2", "s3"], 1.0)}, domains=dict.fromkeys(["s0", "s1", "s2", "s3"], "web"), share=0.4, max_epochs=1, counted="n_tokens")
    assert sum(r.tokens for r in plan.collect()) == 50 * 300 + 150 * 100
    budgets, drawn = {(r.lang, r.source): r.budget for r in plan.collect()}, Counter()
    for row in draw_mixture(docs, plan, counted="n_tokens").collect():
        drawn[row.lang or "", row.source] += row.copies * row.n_tokens
    assert all(budget - 300 < drawn[leaf] <= budget for leaf, budget in budgets.items())


def test_models_on_held_out_documents(spark, data_dir):
    folder = data_dir / "sf0.1"
    docs, labels = (spark.read.parquet(str(folder / f"{name}.parquet")) for name in ("documents", "labels"))
    held = "crc32(cast(cast(doc_id AS string) AS binary)) % 4 = 2"
    scores = score_toxicity(docs.where(held), learn_toxicity(docs, labels.where(f"NOT {held}"))).join(labels, "doc_id").collect()
    assert np.mean([r.score >= 0.3 for r in scores if r.toxic == 1]) > 0.8
    assert np.mean([r.score >= 0.3 for r in scores if r.toxic == 0]) < 0.02
    kept = quality_verdicts(docs, labels.where(f"NOT {held}")).where(held).where("NOT base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept for r in kept if r.quality == 1]) > 0.97
    assert np.mean([r.kept for r in kept if r.quality == 0]) < 0.5


def test_empty_tables(spark, tmp_path):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    write_token_files(docs, f"{tmp_path}/none")
    for df in (
        encode_documents(docs), scan_licenses(docs), near_duplicates(docs), drop_repeated_passages(docs), fingerprint_with_edits(docs), pii.find_personal_data(docs),
        quality_verdicts(docs, labels), score_toxicity(docs, learn_toxicity(docs, labels)), draw_mixture(docs, plan_mixture(docs)), read_token_files(spark, f"{tmp_path}/none"),
    ):
        assert df.collect() == []


def test_odd_rows_and_missing_labels(spark, odd_texts):
    docs = table(spark, odd_texts * 2, [None, *range(2, 24)] + [23])  # a null id and a repeated one
    labels = spark.createDataFrame([(2, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert quality_verdicts(docs, labels).count() == 24
    assert {r.score for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()} == {0.5}
    assert near_duplicates(docs).count() == fingerprint_with_edits(docs).count() == drop_repeated_passages(docs).count() == 24
