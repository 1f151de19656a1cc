import re
from collections import Counter

import numpy as np
import pytest

from matinee.llm import jobs
from matinee.llm.mix_schedule import MixSchedule, permute, allocate_source_targets
from matinee.llm.mixing import mix_sources
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import read_rows, table


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_capped_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights, capped_targets = {name: n % 3 + 1 for n, name in enumerate(names)}, {}
    while True:
        remaining = sum(source_sizes.values()) - sum(capped_targets.values())
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        targets = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 3.0 * source_sizes[name]
            for name in uncapped_weights
            if targets[name] > 3 * source_sizes[name]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert allocate_source_targets([1, 8, 91, 0], [1, 1, 2, 5], 100, max_passes=3) == [
        3,
        24,
        73,
        0,
    ]
    assert allocate_source_targets([10, 10], [1, 0], 100, max_passes=3) == [30, 0]


def test_each_source_meets_target_word_count(spark, any_corpus):
    docs = read_rows(any_corpus, "documents", "doc_id", "text", "source")
    source_sizes = Counter()
    for _, text, source in docs:
        source_sizes[source] += size(text)
    targets = compute_capped_targets(source_sizes)
    result = collect_rows(jobs.source_mixture(spark, any_corpus))
    expected = [
        (n, size(text), source_sizes[source], targets[source])
        for n, text, source in docs
    ]
    assert_same_rows([row[:4] for row in result], expected)

    sampled_words, target_words = Counter(), Counter()
    for _, doc_size, source_size, _, num_words in result:
        assert 0 <= num_words <= 3 * doc_size
        sampled_words[source_size] += num_words
    for source, target in targets.items():
        target_words[source_sizes[source]] += round(target)
    assert sampled_words == target_words


def test_preserves_schema_and_word_counts_on_edge_case_input(spark, awkward_corpus):
    docs_df = jobs.read_corpus(spark, awkward_corpus)
    mixture = mix_sources(docs_df, (1, 2, 3))
    sampled_words, output_words = Counter(), Counter()
    for row in mixture.counts().collect():
        sampled_words[row.doc_id] += row.taken
    for row in mixture.documents().collect():
        output_words[row.doc_id] += size(row.text)
    assert (
        mixture.documents().dtypes == docs_df.dtypes and +sampled_words == output_words
    )


def test_blocks_documents_and_counts_are_consistent(spark, like_a_cluster):
    rows = [
        (n, " ".join(f"{n}:{word}" for word in range(n * 7 % 40)), "aaabbc"[n % 6], 0)
        for n in range(120)
    ]
    docs_df = spark.createDataFrame(table("documents", rows))
    settings = {
        "weights": {"a": 1, "b": 4, "c": 4},
        "block_words": 16,
        "shard_blocks": 10,
    }
    mixture = mix_sources(docs_df, **settings)

    blocks = {
        (row.shard, row.slot): " ".join(part.text for part in row.parts).split()
        for row in mixture.blocks().collect()
    }
    assert sorted(blocks) == [divmod(n, 10) for n in range(len(blocks))]
    assert sum(len(words) != 16 for words in blocks.values()) <= 1 + 2 + 3
    block_word_counts = Counter(word for words in blocks.values() for word in words)
    documents = mixture.documents().collect()
    assert block_word_counts == Counter(
        word for row in documents for word in row.text.split()
    )
    assert all(row.n_chars == len(row.text) or row[:4] in rows for row in documents)
    assert set(block_word_counts.values()) == {1, 2, 3}

    counts = collect_rows(mixture.counts())
    words_per_doc = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert all(
        sampled_words == words_per_doc[doc_id] for doc_id, *_, sampled_words in counts
    )
    assert_same_rows(mix_sources(docs_df.repartition(7), **settings).counts(), counts)


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_each_key_produces_distinct_permutation(count):
    permutations = [
        permute(
            np.arange(count + 1),
            np.full(count + 1, count),
            np.full(count + 1, key, np.uint64),
        )
        for key in (1, 2)
    ]
    assert all(
        sorted(perm) == list(range(count + 1)) and perm[-1] == count
        for perm in permutations
    )
    assert count < 64 or (permutations[0] == permutations[1]).mean() < 0.2


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    word_counts = np.array([10_000, 30_000, 0, 60_000])
    schedule = MixSchedule(
        word_counts, word_counts, block_words=1, shard_blocks=500, seed=1
    )
    sources_by_shard = [
        schedule.slots(shard)["source_no"] for shard in range(schedule.shards)
    ]
    counts = np.array(
        [np.bincount(sources, minlength=4) for sources in sources_by_shard]
    )
    assert (counts.sum(axis=0) == word_counts).all() and (
        counts.sum(axis=1) == 500
    ).all()
    assert 0.7 < counts[:, 1].std() / np.sqrt(500 * 0.3 * 0.7) < 1.7
