"""The corpus operators on small rows made up for these tests, against plain versions of what they compute."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from comptoir.llm import (decontamination, embeddings, graph, language_model, mixing, repeats, simhash, token_counts,
                          token_files, toxicity, warc)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, row string, part int, size int, score double"


def _text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ba", "ko", "ri", "tu", "ne", "sal"]) for _ in range(pick.randint(1, 4))) for _ in range(words))


# Made-up documents: copies, a null, an empty and a long text, odd white space, a repeated row, columns with clashing names.
LONG = _text(1, 30_000)
SHARED = _text(2, 45)
TEXTS = [
    (0, _text(3, 80)), (1, _text(3, 80)), (2, SHARED + " " + _text(4, 30)), (3, _text(5, 25) + "\n" + SHARED), (4, None), (5, ""),
    (6, LONG), (7, "É <|endoftext|> ÀB c\x1cd 日本\ttail"), (7, "É <|endoftext|> ÀB c\x1cd 日本\ttail"), (8, "word " * 60), (None, "no id here")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "xx" if i != 3 else None, f"s{(i or 0) % 3}" if i != 2 else None, len(t or ""), "r", 1, 2, 0.5)
                                  for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_token_counts_and_files_match_the_library(docs, empty):
    library = Tokenizer.from_file(VOCABULARY)
    counted = _by_id(token_counts.count_tokens(docs, VOCABULARY))
    written = token_files.tokenize_to_files(docs, VOCABULARY).collect()
    assert len(written) == len(TEXTS)
    start = 0
    for row in sorted(written, key=lambda r: r["start"]):
        ids = library.encode(dict(TEXTS)[row["doc_id"]] or "", add_special_tokens=False).ids
        assert counted[row["doc_id"]]["n_tokens"] == len(ids)
        ids = np.array([*ids, 1], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_counts.count_tokens(empty, VOCABULARY).count() == 0
    assert token_files.tokenize_to_files(empty, VOCABULARY).count() == 0


def test_codes_give_any_id():
    ids = np.array([0, 255, 256, 65_535, 65_536, 2**32 - 1, *range(0, 200_000, 97)], np.uint32)
    codes = token_files.Codes(token_files.pack(ids))
    assert np.array_equal(codes.all(), ids)
    assert [codes[i] for i in range(0, len(ids), 13)] == ids[::13].tolist()
    with pytest.raises(IndexError):
        codes[len(ids)]


def test_mixture_meets_its_targets(docs, empty):
    rows = mixing.mixture(docs).collect()
    assert len(rows) == len(TEXTS)
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sorted(r["size"] for r in rows) == sorted(len((t or "").encode().split()) for _, t in TEXTS)
    assert sum({(r["source_size"], r["target"]): r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(map(tuple, mixing.mixture(docs.repartition(5)).collect()), key=str) == sorted(map(tuple, rows), key=str)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].encode().split()) for r in mixed.collect()) == sum(r["taken"] for r in rows)
    assert mixing.mixture(empty).count() == 0


def test_permutation_is_one(spark):
    from pyspark.sql import functions as F

    places = spark.range(1000).select(mixing.permuted(F.col("id"), F.lit(1000).cast("bigint"), F.lit("x"))).collect()
    assert sorted(p[0] for p in places) == list(range(1000)) != [p[0] for p in places]


def test_repeats_match_a_plain_version(docs, empty):
    unique = docs.where("doc_id is not null and doc_id <> 7")
    found = _by_id(repeats.remove_repeats(unique, part_docs=2))
    seen: set = set()
    for doc_id, text in [x for x in TEXTS if x[0] not in (None, 7)]:
        words = (text or "").split()
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                keep[i:i + 20] = [False] * 20
            seen.add(window)
        kept = " ".join(w for w, k in zip(words, keep) if k)
        assert (found[doc_id]["n_words"], found[doc_id]["n_removed"], found[doc_id]["kept"]) == (len(words), keep.count(False), kept)
        assert found[doc_id]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert repeats.remove_repeats(docs).count() == len(TEXTS)
    assert repeats.remove_repeats(empty).count() == 0


def test_language_model_is_a_distribution_and_prefers_its_language(spark, docs, empty):
    scored = _by_id(language_model.score_texts(docs))
    assert len(scored) == len(TEXTS) - 1
    assert all(r["score"] < 0 and r["n_known"] <= r["n_tokens"] for r in scored.values())
    # Made-up texts of the training's syllables and of others.
    more = [(100 + i, _text(100 + i, 200)) for i in range(60)] + [(900, _text(77, 50)), (901, "xq zvw pfx " * 17)]
    scored = _by_id(language_model.score_texts(spark.createDataFrame([(i, t, "xx") for i, t in more], "doc_id bigint, text string, lang string")))
    assert scored[900]["score"] / 51 > scored[901]["score"] / 52
    held = [r for r in scored.values() if r["held_out"] and r["doc_id"] < 900]
    assert held and sum(r["score"] for r in held) > sum(r["n_tokens"] for r in held) * -5
    assert language_model.score_texts(empty).count() == 0


def test_every_language_has_its_own_word_counts(spark):
    # Made-up languages of 20 words each, all equally common.
    rows = []
    for k in range(24):
        words = [f"{w}{k}" for w in _text(k, 20).split()]
        rows += [(100 * k + i, " ".join(random.Random(100 * k + i).choices(words, k=40)), f"l{k}") for i in range(10)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    means = [np.mean([r["score"] / r["n_tokens"] for r in scored if r["doc_id"] // 100 == k]) for k in range(24)]
    assert len(scored) == len(rows) and min(means) > max(means) - 0.5


def test_toxicity_learns_stems_and_reads_clauses(spark, empty):
    # Made-up texts in which "grobl..." is an insult.
    rows = [(i, _text(i, 40) + (f" grobl{'aeiou'[i % 5]}k " if i % 4 == 0 else " ") + _text(i + 500, 5)) for i in range(200)] + [(900, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    found = toxicity.score_toxicity(docs, labels).collect()
    assert all(r["predicted"] == int((r["doc_id"] or 1) % 4 == 0) for r in found if r["doc_id"] != 900 and r["held_out"])
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.score_toxicity(empty, labels.limit(0)).count() == 0
    plain, negated, quoted, aimed = (toxicity.clause_weight(x) for x in (b"-i-", b"n-i-", b"r--i", b"y-i"))
    assert negated < quoted < plain < aimed
    assert toxicity.clause_weight(b"n.i") == plain


def test_archives_round_trip_and_salvage(spark):
    # Made-up pages: equal payloads, a short one twice, a null, a line break in an address.
    big = "<p>" + "x" * 200 + "WARC/1.1\r\n"
    pages = [(3, "u3", big), (1, "u\r\n1", big), (2, None, big), (4, "u4", "short"), (5, "u5", "short"), (6, "u6", None)]
    rows = {r["page_id"]: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert all(rows[i]["payload_digest"] == hashlib.sha256((h or "").encode()).hexdigest() and rows[i]["payload_bytes"] == len((h or "").encode())
               for i, _, h in pages)

    def record(n: int) -> bytes:
        body = f"body {n} ".encode() * 50
        return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{n}>\r\nContent-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"

    def read(data: bytes) -> tuple[list, int]:
        found = list(warc.salvage(data))
        return [r["record_id"] for r in found if "problem" not in r], sum("problem" in r for r in found)

    plain = [record(n) for n in range(4)]
    assert read(b"".join(plain)) == (["<0>", "<1>", "<2>", "<3>"], 0)
    # Deliberately damaged archives: a cut record, noise between records, a broken gzip member.
    assert read(plain[0] + plain[1][:200] + plain[2] + b"noise" + plain[3]) == (["<0>", "<2>", "<3>"], 2)
    members = [gzip.compress(r) for r in plain]
    members[1] = members[1][:25] + b"\0\0\0\0" + members[1][29:]
    ids, gaps = read(b"".join(members))
    assert ids == ["<0>", "<2>", "<3>"] and gaps >= 1
    # Deliberately damaged first version lines: a plain archive that holds a compressed payload, and a gzip archive.
    inner = gzip.compress(b"payload " * 9)
    image = b"WARC/1.0\r\nContent-Length: %d\r\n\r\n" % len(inner) + inner + b"\r\n\r\n"
    assert read(b"XARC" + b"".join([*plain[:2], image, *plain[2:]])[4:]) == (["<1>", None, "<2>", "<3>"], 1)
    assert read(b"X" + b"".join(map(gzip.compress, plain))[1:]) == (["<1>", "<2>", "<3>"], 1)


def test_damage_to_a_written_archive_costs_one_record(spark, tmp_path):
    # Made-up pages; the last one is so large that its length takes all four bytes of a gzip member's end.
    pages = [(i, f"u{i}", _text(i, 50)) for i in range(20)] + [(20, "u20", "x" * (1 << 24))]
    folder = tmp_path / "archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), str(folder))
    whole = [path.read_bytes() for path in folder.glob("part-*")]
    assert sum("problem" not in row for data in whole for row in warc.salvage(data)) == len(pages)
    assert all(gzip.decompress(data).startswith(b"WARC/1.1") for data in whole if data)
    data = max(whole, key=lambda d: d.count(warc.GZIP))
    ids = [row["record_id"] for row in warc.salvage(data)]
    assert len(ids) > 2
    # Deliberately damaged: one byte of the first record.
    damaged = data[:60] + bytes([data[60] ^ 255]) + data[61:]
    assert [row["record_id"] for row in warc.salvage(damaged) if "problem" not in row][-len(ids) + 1:] == ids[1:]


def test_covering_masks_miss_no_pair():
    masks, pick = simhash.covering_masks(3), random.Random(0)
    for _ in range(5000):
        flipped = sum(1 << b for b in pick.sample(range(64), 3))
        assert any(not mask & flipped for mask in masks)


def test_simhash_groups(docs, empty):
    rows = simhash.simhash_groups(docs).collect()
    assert len(rows) == len(TEXTS)
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups[1] == 0 and groups[5] == 4 and groups[6] == 6
    assert {r["fingerprint"] for r in rows if r["doc_id"] in (4, 5)} == {"0" * 16}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(set(groups.values()) - {None})
    assert simhash.simhash_groups(empty).count() == 0


def test_components_and_large_groups(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in graph.components(chain).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    from pyspark.sql import functions as F

    members = spark.range(50).withColumn("k", F.lit(1))
    rows = graph.pair_blocks(members, ["k"], F.col("id"), F.xxhash64("id"), 8).collect()
    met = {frozenset(p) for r in rows for p in ([(a, b) for a in r["left"] for b in r["right"] or r["left"]])}
    assert all(frozenset((a, b)) in met for a in range(50) for b in range(50))
    assert max(len(r["left"]) for r in rows) < 25


def test_embedding_groups_match_brute_force(spark):
    noise = np.random.default_rng(0)
    base = noise.standard_normal((60, 16))
    vectors = np.r_[base, base[:30] + 0.05 * noise.standard_normal((30, 16)), base[:5]]
    rows = [(i, v.tolist(), i % 60 % 2) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, base[0].tolist(), None), (204, [1.0, None], 0), (205, [1.0, 2.0], 0)]
    found = {r["vec_id"]: r for r in embeddings.embedding_groups(
        spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int"), cell_rows=20).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (same[:, None] == same)
    assert [found[i]["n_links"] for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i]["component_id"] == np.flatnonzero(near[i])[0] for i in range(len(rows)))
    assert all(found[r[0]]["n_links"] == 0 and found[r[0]]["kept"] for r in odd)


def test_leaks_are_found_and_others_left(spark, empty):
    items = [(i, _text(1000 + i, 30) + ". " + _text(2000 + i, 6)) for i in range(20)] + [(50, None), (51, "...")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    reworded = items[2][1].split()
    reworded[5] = reworded[17] = "changed"
    rows = [(i, _text(i, 300)) for i in range(60)] + [
        (100, _text(70, 90) + " " + items[1][1].upper() + " " + _text(71, 50)), (101, " ".join(reworded)),
        (102, _text(72, 50) + " " + " ".join(items[3][1].split()[:9])), (103, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(100, 1), (101, 2)}
    assert decontamination.drop_leaked(docs, benchmark).count() == len(rows) - 2
    assert decontamination.find_leaks(empty, benchmark).count() == decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.common_subsequence([1, 2, 3, 4], [9, 2, 1, 3, 3, 4]) == 3


def test_an_item_in_much_of_the_corpus_is_found(spark):
    # Made-up texts: a third of them, or all, hold the same item.
    item, other = _text(1000, 30) + ". " + _text(2000, 6), _text(1001, 30) + ". " + _text(2001, 6)
    benchmark = spark.createDataFrame([(1, item), (2, other)], "item_id bigint, text string")
    for every in (3, 1):
        rows = [(i, _text(i, 30) + " " + (item if i % every == 0 else _text(i + 300, 36)) + " " + _text(i + 600, 30)) for i in range(60)]
        found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, 1) for i in range(0, 60, every)]


def test_dropping_near_duplicates_loses_no_text(spark):
    # Made-up texts: three different ones without or with repeated ids, a copy with another id, exact repeats.
    a, b, c, d = (_text(seed, 60) for seed in (21, 22, 23, 24))
    rows = [(None, a), (None, b), (1, c), (1, d), (2, c), (None, c), (1, d), (None, a)]
    docs = spark.createDataFrame([(i, t, "xx", "s", 0, "r", 1, 2, 0.5) for i, t in rows], SCHEMA).repartition(3)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(0, a), (0, b), (1, c), (1, d)])


def test_pipeline_runs_on_odd_rows(spark, docs, tmp_path):
    import corpus_pipeline

    # Made-up items and labels for the odd documents above.
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, SHARED), (2, None)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1, int(i == 6)) for i in range(9)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    made = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert made and all(r["n_tokens"] >= 1 for r in made)
    assert not {2, 3} & {r["doc_id"] for r in made}  # these quote the benchmark


def test_hashed_sample_is_that_of_a_full_sort(spark):
    from pyspark.sql import functions as F

    from comptoir.llm.shared import hashed_sample

    numbers = spark.range(20_000).repartition(5)
    whole = numbers.orderBy(F.xxhash64("id")).limit(300)
    assert [r[0] for r in hashed_sample(numbers, 300, "id").collect()] == [r[0] for r in whole.collect()]
    assert hashed_sample(numbers.limit(10), 300, "id").count() == 10


def test_the_latent_space_counts_every_text(spark):
    # Made-up term numbers: texts of up to 100 words, of which terms 1 to 5 count.
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, 9, n).astype(np.uint32) for n in rng.integers(0, 100, 6_000)]
    encoded = spark.createDataFrame([(t.tobytes(),) for t in texts], "codes binary")
    place = np.array([0, 1, 2, 3, 4, 5, 0, 0, 0])
    wanted = np.zeros((5, 5))
    stride = decontamination.STRIDE
    for text in texts:
        for start in range(-stride, len(text), stride):
            passage = np.bincount(text[max(start, 0):start + 2 * stride], minlength=9)[1:6]
            wanted += np.outer(passage, passage)
    assert np.array_equal(decontamination._shared_passages(encoded, place, 5), wanted)
