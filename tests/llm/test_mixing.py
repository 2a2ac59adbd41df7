"""Test source mixing against reference targets, and its output blocks against the input documents."""

from collections import Counter, defaultdict
from itertools import cycle, groupby
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from ambulytics.llm.documents import to_keyed_rows, split_words
from ambulytics.llm.mixing import (
    MixConfig,
    mix_sources,
    permute_index,
    build_cyclic_weights,
)
from ambulytics.llm.queries import mix_report
from tests.compare import assert_rows_equal
from tests.llm.made_up import Doc, make_df, words


def compute_source_sizes(docs: list[Doc]) -> Counter:
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(words(doc.text))
    return sizes


def reference_mixing_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = sizes.total() - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return shares | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 3.0 * sizes[source]
            del weights[source]


def test_each_source_meets_its_target(spark, corpus):
    sizes = compute_source_sizes(corpus.docs)
    targets = reference_mixing_targets(sizes)
    sampled_counts = Counter()
    report_df = mix_report(spark, corpus.folder)
    assert_rows_equal(
        report_df.select("doc_id", "size", "source_size", "target"),
        [
            (d.doc_id, len(words(d.text)), sizes[d.source], targets[d.source])
            for d in corpus.docs
        ],
    )
    for row in report_df.collect():
        assert 0 <= row.taken <= 3 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


def test_mix_is_deterministic_regardless_of_partitioning(odd_docs, configure):
    def build_mix(docs_df):
        return mix_sources(
            docs_df, build_cyclic_weights(docs_df, [5, 2, 1]), MixConfig(64, 16)
        )

    baseline_mix = build_mix(odd_docs)
    usage = baseline_mix.usage().collect()
    documents = baseline_mix.documents().collect()
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_rows_equal(build_mix(odd_docs.repartition(5)).usage(), usage)

    sampled_counts = Counter()
    output_counts = Counter()
    for row in usage:
        sampled_counts[row.doc_id] += row.taken
    for row in documents:
        output_counts[row.doc_id] += len(words(row.text))
    assert (
        +sampled_counts == output_counts and documents[0].__fields__ == odd_docs.columns
    )


def test_usage_and_passages_match_word_level_reference(odd_docs):
    mix = mix_sources(
        odd_docs, build_cyclic_weights(odd_docs, [5, 2, 1]), MixConfig(64, 16)
    )
    texts_by_key = dict(to_keyed_rows(odd_docs).select("key", "row.text").collect())
    layout = mix.layout.orderBy("offset", "size").collect()
    streams = defaultdict(list)
    for doc_index, row in enumerate(layout):
        assert len(streams[row.stream]) == row.offset
        streams[row.stream] += [
            (doc_index, position)
            for position in range(len(words(texts_by_key[row.key])))
        ]
    sampled_positions = defaultdict(list)
    for slot in mix.slots.collect():
        for doc_index, position in streams[slot.stream][64 * slot.block :][
            : slot.n_tokens
        ]:
            sampled_positions[doc_index, slot.epoch].append(position)

    sampled_counts, expected_passages = Counter(), []
    for (doc_index, _), positions in sampled_positions.items():
        sampled_counts[doc_index] += len(positions)
        key, doc_words = layout[doc_index].key, words(
            texts_by_key[layout[doc_index].key]
        )
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        ):
            expected_passages.append(
                (key.doc_id, [doc_words[position] for _, position in run])
            )
    assert len(expected_passages) > len(sampled_positions)
    assert_rows_equal(
        mix.documents().select("doc_id", split_words()), expected_passages
    )
    expected_usage = [
        (row.key.doc_id, sampled_counts[doc_index])
        for doc_index, row in enumerate(layout)
    ]
    assert_rows_equal(mix.usage().select("doc_id", "taken"), expected_usage)


def test_blocks_are_randomly_assigned_to_shards_in_epoch_order(spark):
    sizes = {"large": 120, "small": 10, "unweighted": 5, "empty": 0}
    docs = [
        Doc(
            doc_id,
            " ".join(f"{source}-{doc_id}-{i}" for i in range(size + doc_id)),
            source=source,
        )
        for source, size in sizes.items()
        for doc_id in range(40 if size else 1)
    ]
    weights_df = spark.createDataFrame(
        [("large", 1), ("small", 1), ("empty", 9)], "source string, weight int"
    )
    config = MixConfig(block_tokens=7, shard_blocks=20, scale=0.7)
    blocks = mix_sources(make_df(spark, docs), weights_df, config).blocks().collect()

    shard_positions = sorted((block.shard, block.position) for block in blocks)
    assert shard_positions == [divmod(i, 20) for i in range(len(blocks))]
    assert sum(len(block.tokens) < 7 for block in blocks) <= 4
    tokens = defaultdict(list)
    shards = defaultdict(list)
    for block in blocks:
        tokens[block.source, block.epoch] += block.tokens
        shards[block.source, block.epoch].append(block.shard)
    assert set(tokens) == {("large", 0), ("small", 0), ("small", 1), ("small", 2)}
    assert all(
        len(set(epoch_tokens)) == len(epoch_tokens) for epoch_tokens in tokens.values()
    )
    assert (
        len(tokens["small", 0])
        == len(tokens["small", 1])
        == compute_source_sizes(docs)["small"]
    )
    assert len(tokens["large", 0]) == round(0.35 * compute_source_sizes(docs).total())
    assert max(shards["small", 0]) <= min(shards["small", 1])

    blocks_per_shard = [
        shards["large", 0].count(shard) for shard in range(len(blocks) // 20)
    ]
    assert (
        mean(blocks_per_shard) == pytest.approx(10, abs=0.3)
        and 2.5 < variance(blocks_per_shard) < 10
    )


def test_token_ids_can_be_mixed_instead_of_words(spark):
    rows = [(1, "a", [1, 2, 3]), (2, "a", None), (3, "b", [7, 8, 9])]
    docs_df = spark.createDataFrame(rows, "doc_id int, source string, ids array<int>")
    mix = mix_sources(
        docs_df,
        build_cyclic_weights(docs_df, [1, 0]),
        MixConfig(block_tokens=2),
        F.col("ids"),
    )
    assert_rows_equal(
        mix.blocks().select("epoch", "tokens"),
        [(0, [1, 2]), (0, [3]), (1, [1, 2]), (1, [3])],
    )


def test_permute_index_is_bijective_and_depends_on_seed(spark):
    cases_df = spark.createDataFrame(
        [(1, 0), (2, 0), (97, 0), (97, 1), (256, 0)], "n long, seed int"
    )
    n = F.col("n")
    permuted_indices = F.transform(
        F.sequence(F.lit(0), n - 1), lambda i: permute_index(i, n, F.col("seed"))
    )
    results = [row[0] for row in cases_df.select(permuted_indices).collect()]
    assert all(sorted(result) == list(range(len(result))) for result in results)
    assert (
        results[2] != results[3]
        and sum(i == permuted for i, permuted in enumerate(results[4])) < 8
    )
