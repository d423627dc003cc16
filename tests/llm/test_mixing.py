"""Mixture on made-up sources: targets worked by hand, and the blocks of every shard."""

from __future__ import annotations

from collections import Counter

import pytest

from comptoir.llm import mixing

# Words name their source and place, so that blocks can be traced back.
SIZES = {"a": 40_000, "b": 90_000, None: 30_000}
DOC_WORDS = 250


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(source, [f"{source}{n}" for n in range(start, start + DOC_WORDS)]) for source, size in SIZES.items() for start in range(0, size, DOC_WORDS)]
    return spark.createDataFrame([(i, " ".join(words), source, 7) for i, (source, words) in enumerate(rows)],
                                 "doc_id bigint, text string, source string, shard int")


def test_sources_meet_targets_worked_by_hand(docs):
    # Weights 3, 1, 2 share 240,000 words: "a" stops at 80,000, then the null source at 60,000; "b" takes the other 100,000.
    taken, targets = Counter(), {}
    for r in mixing.mixture(docs).collect():
        source = {size: name for name, size in SIZES.items()}[r["source_size"]]
        taken[source] += r["taken"]
        targets[source] = r["target"]
        assert r["size"] == DOC_WORDS and r["taken"] <= 2 * r["size"] and bool(r["shards"]) == (r["taken"] > 0)
    assert targets == pytest.approx({"a": 80_000, "b": 100_000, None: 60_000})
    assert all(abs(taken[s] - targets[s]) <= mixing.BLOCK_WORDS for s in SIZES)


def test_shards_hold_drawn_blocks_of_all_sources(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 400)
    blocks = mixing.mix_blocks(docs).collect()
    places = sorted(r["shard"] * 400 + r["place"] for r in blocks)
    assert places == list(range(len(blocks)))  # every slot is filled once
    used = Counter(word for r in blocks for word in r["text"].split())
    assert max(used.values()) == 2
    taken = mixing.mixture(docs).collect()
    assert sum(used.values()) == sum(r["taken"] for r in taken)
    # Blocks are runs of one source's words; documents within a block may come from anywhere in it.
    assert all(word.startswith(str(r["source"])) for r in blocks for word in r["text"].split())
    assert sum(len(r["text"].split()) != mixing.BLOCK_WORDS for r in blocks) <= 2 * len(SIZES)
    # Draws differ between shards, but each stays within five deviations of the source's share.
    for source in SIZES:
        share = sum(r["source"] == source for r in blocks) / len(blocks)
        counts = [sum(r["source"] == source and r["shard"] == shard for r in blocks) for shard in range(len(blocks) // 400)]
        assert len(set(counts)) > 1
        assert all(abs(n - 400 * share) < 5 * (400 * share * (1 - share)) ** 0.5 for n in counts)
